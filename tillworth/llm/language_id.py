"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for a language is the sum of its ``word_features`` weights. Learned transition weights add context,
so an ambiguous word takes the language of its neighbours while foreign phrases are still detected.
Forward-backward computes each word's marginal probabilities given the full text. ``language_training`` fits the model.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillworth.llm.forward_backward import marginals
from tillworth.llm.shards import SHARD_BYTES, apply_per_shard
from tillworth.llm.word_features import LetterWords, Lexicon, split_letter_words
from tillworth.sources import files

UNDETERMINED = "und"

_SPAN_TYPE = "struct<start: bigint, end: bigint, lang: string, score: double>"
_LANGUAGE_TYPE = f"lang string, score double, spans array<{_SPAN_TYPE}>"
# Arrays hold one value per word and language, so shard size is scaled down above this many languages.
_LANGUAGES_PER_FULL_SHARD = 4


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: sorted ``languages``, ``log_priors`` for a text's first word, ``lexicon`` and ``weights``.

    The weight matrix has one column per language. Its rows are, in order: the hash buckets for n-grams and affixes,
    one row per language for the lexicon log count, and one transition row per language of the previous word.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    lexicon: Lexicon
    weights: np.ndarray

    @property
    def feature_bits(self) -> int:
        """The number of bits in a hashed feature index."""
        return (len(self.weights) - 2 * len(self.languages)).bit_length() - 1

    @property
    def transitions(self) -> np.ndarray:
        """The transition weights, indexed by previous language (row) and current language (column)."""
        return self.weights[len(self.weights) - len(self.languages) :]

    def spelling_scores(
        self, words: LetterWords, feature_slots: np.ndarray
    ) -> np.ndarray:
        """Sum the n-gram and affix weights for each word in the vocabulary."""
        return np.add.reduceat(
            sum(self.weights.take(indices, axis=0) for indices in feature_slots),
            words.starts,
        )

    def lexicon_scores(self, counts: np.ndarray) -> np.ndarray:
        """Return the score contribution of each row of lexicon counts."""
        return (
            np.log1p(counts)
            @ self.weights[-2 * len(self.languages) : -len(self.languages)]
        )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column, predicted from the full ``text`` only.

    ``lang`` is the language with the largest expected share of letters, and ``score`` is that share. ``spans`` lists
    the maximal runs of words with the same predicted language: ``start`` and ``end`` in code points, ``lang`` and
    ``score``. Ties go to the language that sorts first.

    Null texts and texts without letters are ``UNDETERMINED`` with score 0, as are all texts if the model has no
    languages. Rows are labelled independently, including duplicates. An existing ``language`` column is replaced and
    all other columns are preserved. Empty input returns an empty DataFrame.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(_arrays(model))
    shard_bytes = (
        SHARD_BYTES
        * _LANGUAGES_PER_FULL_SHARD
        // max(len(model.languages), _LANGUAGES_PER_FULL_SHARD)
    )

    def classify(texts: Sequence[bytes]) -> list[tuple]:
        return _classify_shard(_from_arrays(*model_broadcast.value), texts)

    return docs.withColumn(
        "language",
        apply_per_shard(classify, _LANGUAGE_TYPE, "text", shard_bytes=shard_bytes),
    )


def save_language_model(spark: SparkSession, path: str, model: LanguageModel) -> None:
    """Save the model to a new NumPy archive so it can label other corpora without training data."""
    archive = io.BytesIO()
    np.savez_compressed(archive, *_arrays(model))
    files.create_file(spark, path, archive.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    if not files.is_file(spark, path):
        raise FileNotFoundError(f"There is no language model at {path}.")
    return _from_arrays(*np.load(io.BytesIO(files.read_file(spark, path))).values())


def _arrays(model: LanguageModel) -> tuple[np.ndarray, ...]:
    return (
        np.array(model.languages, str),
        model.log_priors,
        model.weights,
        *model.lexicon,
    )


def _from_arrays(
    languages: np.ndarray,
    log_priors: np.ndarray,
    weights: np.ndarray,
    *lexicon: np.ndarray,
) -> LanguageModel:
    return LanguageModel(languages.tolist(), log_priors, Lexicon(*lexicon), weights)


def _classify_shard(model: LanguageModel, texts: Sequence[bytes]) -> list[tuple]:
    words = split_letter_words([text.decode(errors="replace") for text in texts])
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not len(words.ids) or not model.languages:
        return results
    scores = model.spelling_scores(words, words.feature_slots(model.feature_bits))
    scores += model.lexicon_scores(model.lexicon.look_up(words, len(model.languages)))
    doc_indices = words.owners()
    is_doc_start = np.diff(doc_indices, prepend=-1) > 0
    probs = marginals(
        scores.take(words.ids, axis=0),
        is_doc_start,
        model.transitions,
        model.log_priors,
    ).labels

    predictions = probs.argmax(axis=1)
    run_starts = np.flatnonzero(is_doc_start | (np.diff(predictions, prepend=-1) != 0))
    run_letters = np.add.reduceat(
        probs * (words.widths - 2)[words.ids, None], run_starts
    )
    run_scores = run_letters[
        np.arange(len(run_starts)), predictions[run_starts]
    ] / run_letters.sum(axis=1)
    columns = (
        words.edges[run_starts, 0],
        words.edges[np.roll(run_starts, -1) - 1, 1],
        predictions[run_starts],
        run_scores,
    )
    spans = [
        (*span, model.languages[label], score)
        for *span, label, score in zip(*(c.tolist() for c in columns))
    ]
    for start, end in pairwise(
        [*np.flatnonzero(is_doc_start[run_starts]).tolist(), len(run_starts)]
    ):
        doc_letters = run_letters[start:end].sum(axis=0)
        share = float(doc_letters.max() / doc_letters.sum())
        results[doc_indices[run_starts[start]]] = (
            model.languages[doc_letters.argmax()],
            share,
            spans[start:end],
        )
    return results
