"""Train the word-level language identification model from document-level labels.

Documents are split into runs of words that inherit the document's label. Spark shuffles the runs randomly into
partitions of bounded size, where they are concatenated into code-switched sequences with a known label per word.
In each epoch, every partition runs AdaGrad on the conditional likelihood from the current weights, and Spark
averages the updates (McDonald, Hall and Mann 2010). Sampling depends on the texts and seed, not on IDs or partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.llm.forward_backward import marginals
from tillworth.llm.frames import store
from tillworth.llm.language_id import LanguageModel
from tillworth.llm.shards import map_rows, iter_text_shards
from tillworth.llm.word_features import NO_FEATURE, Lexicon, split_letter_words
from tillworth.operators.ranking import get_shuffle_partitions
from tillworth.settings import define_setting

# The model is broadcast to every task. Exceeding these limits raises an error instead of truncating it.
MAX_LANGUAGES = 256
MOST_LEXICON_ENTRIES = 20_000_000

_OVERSAMPLE_MARGIN = 100
_RUNS_PER_PARTITION = 4096
_RUNS_PER_STEP = 64
_MIN_STEPS = 32
_RUNS_PER_SEQUENCE = 3
# Weight updates are quantized to integer multiples of this step so their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the language identification model.

    Training uses the full text of up to ``max_per_language`` distinct documents per language, taking a seeded
    sample if there are more. Run lengths are log-uniformly distributed up to ``longest_run`` words, which
    controls how readily the model predicts a language switch.
    """

    max_per_language: int = define_setting(
        1000, "most labelled documents of a language to learn from"
    )
    longest_run: int = define_setting(
        200, "most words between two switches in the training sequences"
    )
    epochs: int = define_setting(3, "passes over the training sequences")
    learning_rate: float = 0.15
    feature_bits: int = 18
    seed: int = define_setting(42, "seed of the sample and of the training sequences")

    def __post_init__(self) -> None:
        if (
            min(self.max_per_language, self.longest_run, self.epochs) < 1
            or not 1 <= self.feature_bits <= 24
        ):
            raise ValueError(
                "max_per_language, longest_run and epochs must be 1 or more, and feature_bits 1 to 24."
            )


DEFAULT_LANGUAGE_TRAINING_CONFIG = LanguageTrainingConfig()


def train_language_model(
    docs: DataFrame, training: LanguageTrainingConfig = DEFAULT_LANGUAGE_TRAINING_CONFIG
) -> LanguageModel:
    """Train the model on the ``text`` and ``lang`` columns. Priors use all distinct texts, not just the sample.

    Rows with a null language or no letters are skipped. Duplicate texts count once per language label.
    Other columns are ignored, and empty input produces a model with no languages.
    """
    languages, n_texts, sample_df = _sample_training_texts(docs, training)
    weights = np.zeros(
        ((1 << training.feature_bits) + 2 * len(languages), len(languages)), np.float32
    )
    model = LanguageModel(
        languages,
        np.log(n_texts / max(n_texts.sum(), 1)),
        _count_words(sample_df),
        weights,
    )
    runs_df = store(
        map_rows(
            sample_df,
            partial(_split_into_runs, training.longest_run),
            "draw bigint, label int, text string",
        )
    )
    n_partitions = math.ceil(runs_df.count() / _RUNS_PER_PARTITION)
    lexicon = docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    for epoch in range(training.epochs if n_partitions else 0):
        model = replace(
            model,
            weights=model.weights
            + _mean_weight_update(
                runs_df, n_partitions, model, lexicon, training, epoch
            ),
        )
    lexicon.destroy()
    return model


def _sample_training_texts(
    docs: DataFrame, training: LanguageTrainingConfig
) -> tuple[list[str], np.ndarray, DataFrame]:
    """Return the languages, their distinct text counts, and a sample with ``text``, ``label`` and ``draw`` columns."""
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64(F.lit(training.seed), "text").alias("draw"),
    )
    hashes_df = store(labelled_df.select("lang", "draw").distinct())
    n_texts = dict(sorted(hashes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(n_texts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, too many for one model."
        )
    language_rows = (
        (label, *lang_count) for label, lang_count in enumerate(n_texts.items())
    )
    languages_df = F.broadcast(
        literal_table(
            docs.sparkSession, language_rows, "label int, lang string, n_texts bigint"
        )
    )
    # Prefilter to rank fewer rows. Hashes are uniform, so each language's smallest ones almost certainly pass.
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "n_texts"
    ) <= 2 * training.max_per_language + _OVERSAMPLE_MARGIN
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked_df = (
        hashes_df.join(languages_df, "lang")
        .filter(is_candidate)
        .withColumn("place", rank)
    )
    sampled_hashes_df = ranked_df.filter(F.col("place") <= training.max_per_language)
    thresholds_df = sampled_hashes_df.groupBy("label", "lang").agg(
        F.max("draw").alias("last_draw")
    )
    selected_df = (
        labelled_df.join(F.broadcast(thresholds_df), "lang")
        .filter("draw <= last_draw")
        .dropDuplicates(["label", "draw"])
    )
    sample_df = selected_df.select(
        F.make_valid_utf8("text").alias("text"), "label", "draw"
    )
    return (
        list(n_texts),
        np.array(list(n_texts.values())),
        store(sample_df.repartition(get_shuffle_partitions(docs), "draw")),
    )


def _count_words(sample_df: DataFrame) -> Lexicon:
    """Build a lexicon of document frequencies per word and language from the sample."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for texts, labels, _ in iter_text_shards(rows):
            words = split_letter_words(texts)
            word_ids, doc_indices = np.divmod(
                np.unique(words.ids.astype(int) * len(texts) + words.owners()),
                len(texts),
            )
            entry_keys, counts = np.unique(
                word_ids * MAX_LANGUAGES + np.array(labels)[doc_indices],
                return_counts=True,
            )
            word_ids, entry_labels = np.divmod(entry_keys, MAX_LANGUAGES)
            yield pa.record_batch(
                {
                    "hash": words.hashes()[word_ids],
                    "label": entry_labels.astype(np.int16),
                    "n": counts,
                }
            )

    partial_counts_df = map_rows(
        sample_df, count_partition, "hash bigint, label smallint, n bigint"
    )
    entries_df = store(
        partial_counts_df.groupBy("hash", "label").agg(
            F.sum("n").cast("float").alias("n")
        )
    )
    if (n_entries := entries_df.count()) > MOST_LEXICON_ENTRIES:
        raise ValueError(
            f"A lexicon of {n_entries} entries is too large for one model; lower max_per_language."
        )
    sorted_entries = entries_df.toArrow().sort_by(
        [("hash", "ascending"), ("label", "ascending")]
    )
    return Lexicon(*(column.to_numpy() for column in sorted_entries.columns))


def _split_into_runs(longest: int, rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Split each full text into runs of words and assign each run a random shuffle key."""
    for texts, labels, text_hashes in iter_text_shards(rows):
        words, runs = split_letter_words(texts), []
        offsets_by_text = np.split(words.edges, words.bounds[1:-1])
        for text, label, text_hash, offsets in zip(
            texts, labels, text_hashes, offsets_by_text, strict=True
        ):
            rng = np.random.default_rng([text_hash % 2**64, label])
            ends = np.unique(
                np.minimum(
                    np.cumsum((longest ** rng.random(len(offsets))).astype(int)),
                    len(offsets),
                )
            )
            for start, end in zip([0, *ends], ends):
                runs.append(
                    (
                        int(rng.integers(2**63)),
                        label,
                        text[offsets[start, 0] : offsets[end - 1, 1]],
                    )
                )
        yield runs


def _mean_weight_update(
    runs_df: DataFrame,
    n_partitions: int,
    model: LanguageModel,
    lexicon: Broadcast,
    training: LanguageTrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Run one epoch and return the weight update averaged across partitions."""
    weights = runs_df.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages

    def train_partitions(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            _, _, labels, texts = zip(*partition_rows, strict=True)
            local_model = LanguageModel(
                languages,
                np.zeros(len(languages)),
                Lexicon(*lexicon.value),
                weights.value.copy(),
            )
            _run_gradient_ascent(
                local_model,
                texts,
                np.array(labels),
                training.learning_rate,
                np.random.default_rng([partition_id, epoch]),
            )
            deltas = np.rint(
                (local_model.weights - weights.value).ravel() / _QUANTIZATION_STEP
            ).astype(np.int64)
            yield pa.record_batch(
                {"cell": np.flatnonzero(deltas), "change": deltas[deltas != 0]}
            )

    keyed_df = runs_df.select(
        (F.col("draw") % n_partitions).cast("int").alias("part"),
        "draw",
        "label",
        "text",
    )
    partitioned_df = keyed_df.repartitionById(
        n_partitions, "part"
    ).sortWithinPartitions("part", "draw")
    delta_sums = (
        map_rows(partitioned_df, train_partitions, "cell bigint, change bigint")
        .groupBy("cell")
        .sum("change")
        .toArrow()
    )
    weights.destroy()
    mean_delta = np.zeros_like(model.weights)
    mean_delta.ravel()[delta_sums[0].to_numpy()] = delta_sums[1].to_numpy() * (
        _QUANTIZATION_STEP / n_partitions
    )
    return mean_delta


def _run_gradient_ascent(
    model: LanguageModel,
    texts: Sequence[str],
    labels: np.ndarray,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Update the weights in place with mini-batch AdaGrad over a partition. Small partitions get multiple passes."""
    squared_grad_sums = np.ones_like(model.weights)
    n_passes = math.ceil(_MIN_STEPS * _RUNS_PER_STEP / len(texts))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(n_passes)])
    for batch in np.array_split(order, len(order) // _RUNS_PER_STEP):
        is_sequence_start = rng.random(len(batch)) < 1 / _RUNS_PER_SEQUENCE
        rows, gradients = likelihood_gradient(
            model,
            [texts[i] for i in batch],
            labels[batch],
            np.cumsum(is_sequence_start),
        )
        squared_grad_sums[rows] += gradients**2
        model.weights[rows] += (
            learning_rate * gradients / np.sqrt(squared_grad_sums[rows])
        )


def likelihood_gradient(
    model: LanguageModel,
    texts: Sequence[str],
    labels: np.ndarray,
    sequence_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse conditional log-likelihood gradient for a batch of runs, as weight row indices and values.

    Consecutive runs with the same value in ``sequence_ids`` form one sequence. The gradient is each feature's observed
    count minus its expected count. Lexicon counts exclude the run's own document, to match inference on unseen text.
    """
    words = split_letter_words(texts)
    n_labels = len(model.languages)
    feature_slots = words.feature_slots(model.feature_bits)
    run_indices = words.owners()
    targets = np.eye(n_labels)[labels[run_indices]]
    is_sequence_start = np.diff(sequence_ids[run_indices], prepend=-1) != 0
    counts = np.maximum(model.lexicon.look_up(words, n_labels)[words.ids] - targets, 0)
    scores = model.spelling_scores(words, feature_slots)[
        words.ids
    ] + model.lexicon_scores(counts)
    expected = marginals(scores, is_sequence_start, model.transitions, model.log_priors)

    def sum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.bincount(groups, column) for column in values.T])

    errors = targets - expected.labels
    is_feature = feature_slots != NO_FEATURE
    active_slots, inverse_indices = np.unique(
        feature_slots[is_feature], return_inverse=True
    )
    feature_word_ids = np.repeat(np.arange(len(words.starts)), words.widths)[
        np.nonzero(is_feature)[1]
    ]
    spelling_grad = sum_by(inverse_indices, sum_by(words.ids, errors)[feature_word_ids])
    transition_grad = (
        targets[:-1].T @ (targets[1:] * ~is_sequence_start[1:, None])
        - expected.transitions
    )
    rows = np.concatenate(
        [active_slots, np.arange(len(model.weights) - 2 * n_labels, len(model.weights))]
    )
    return rows, np.concatenate(
        [spelling_grad, np.log1p(counts).T @ errors, transition_grad]
    )
