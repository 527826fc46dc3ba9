"""Test forward-backward against path enumeration, gradients against finite differences, and held-out accuracy.

The small training examples use synthetic languages.
"""

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import query_duckdb
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_clashing_columns,
    with_clashing_columns,
    write_corpus,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import language_training, model_jobs
from tillworth.llm.forward_backward import marginals
from tillworth.llm.language_id import (
    load_language_model,
    save_language_model,
    with_language,
)
from tillworth.llm.language_training import (
    LanguageTrainingConfig,
    likelihood_gradient,
    train_language_model,
)
from tillworth.llm.word_features import NO_FEATURE, split_letter_words

SYLLABLES = {
    "aa": "ka ki ku na ni to ra",
    "bb": "sch ung ei ver ke na rü",
    "cc": "ка ми но ра ту",
}
SHARED_WORD = "okay"


def _words(rng, lang, n_words):
    lang_words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return [SHARED_WORD if rng.random() < 0.05 else word for word in lang_words]


def _path_scores(scores, transitions, start):
    paths = product(range(len(start)), repeat=len(scores))
    transition_totals = {
        path: sum(transitions[step] for step in pairwise(path)) for path in paths
    }
    return {
        path: start[path[0]] + scores[range(len(path)), path].sum() + total
        for path, total in transition_totals.items()
    }


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=4), st.integers(0, 10**6))
def test_marginals_match_exhaustive_path_enumeration(lengths, seed):
    rng = np.random.default_rng(seed)
    scores, transitions, start = (
        3 * rng.normal(size=shape) for shape in ((sum(lengths), 3), (3, 3), 3)
    )
    expected_labels = np.zeros_like(scores)
    expected_transitions = np.zeros((3, 3))
    offsets = np.cumsum([0, *lengths])
    for begin, end in pairwise(offsets):
        path_scores = _path_scores(scores[begin:end], transitions, start)
        log_normalizer = np.logaddexp.reduce(list(path_scores.values()))
        for path, score in path_scores.items():
            expected_labels[range(begin, end), path] += np.exp(score - log_normalizer)
            for step in pairwise(path):
                expected_transitions[step] += np.exp(score - log_normalizer)
    actual = marginals(scores, np.isin(range(len(scores)), offsets), transitions, start)
    assert actual.labels == pytest.approx(
        expected_labels
    ) and actual.transitions == pytest.approx(expected_transitions)


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((2500, 2))
    scores[-1, 1] = 5000
    actual = marginals(
        scores,
        np.arange(2500) == 0,
        np.log([[0.9999, 0.0001], [0.0001, 0.9999]]),
        np.zeros(2),
    )
    assert actual.labels[:, 1] == pytest.approx(
        (1 + 0.9998 ** np.arange(2499, -1, -1)) / 2
    )


def test_tokenizes_letter_runs_and_extracts_ngram_and_affix_features():
    texts = ["L’ÉTÉ, 42 cafe\u0301s—\u2764\ufe0f été", "", "नमस्ते 你好 bananas"]
    words = split_letter_words(texts)
    tokens = [
        texts[text_idx][start:end].lower()
        for text_idx, (start, end) in zip(words.owners(), words.edges, strict=True)
    ]
    assert tokens == ["l", "été", "cafe\u0301s", "été", "नमस्ते", "你好", "bananas"]
    slots = words.feature_slots(24)
    ngram_slots = set()
    for word, start in zip(dict.fromkeys(tokens), words.starts, strict=True):
        for offset, n in product(range(len(word) + 2), range(1, 6)):
            ngram, slot = f"<{word}>"[offset : offset + n], slots[n - 1, start + offset]
            assert (slot != NO_FEATURE) == (
                len(ngram) == n and len(ngram.strip("<>")) <= 4
            )
            ngram_slots.add((ngram if slot != NO_FEATURE else None, slot))
    assert (
        len(ngram_slots)
        == len(dict(ngram_slots))
        == len({slot for _, slot in ngram_slots})
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(24)
    rows = [
        (lang, " ".join(_words(rng, lang, rng.randint(1, 300))))
        for lang in rng.choices(list(SYLLABLES), k=150)
    ]
    rows += [(None, "kaki"), ("dd", None), ("dd", "12 ?"), *rows[:1] * 200]
    return with_clashing_columns(literal_table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def test_conditional_likelihood_gradient_matches_finite_differences(model):
    texts = ["kaki okay", "schung", "na мира"]
    labels = np.array([0, 1, 2])
    sequences = np.array([0, 0, 1])
    words = split_letter_words(texts)
    rng = np.random.default_rng(3)
    weights, direction = (0.1 * rng.normal(size=model.weights.shape) for _ in range(2))
    weights[NO_FEATURE] = direction[NO_FEATURE] = 0

    def log_likelihood(step):
        perturbed = replace(model, weights=weights + step * direction)
        true_labels = labels[words.owners()]
        counts = np.maximum(
            perturbed.lexicon.look_up(words, 3)[words.ids] - np.eye(3)[true_labels], 0
        )
        spelling = perturbed.spelling_scores(
            words, words.feature_slots(perturbed.feature_bits)
        )
        scores = spelling[words.ids] + perturbed.lexicon_scores(counts)
        chain_params = (perturbed.transitions, perturbed.log_priors)
        paths = {
            tuple(true_labels[a:b]): _path_scores(scores[a:b], *chain_params)
            for a, b in ((0, 3), (3, 5))
        }
        return sum(
            path_scores[path] - np.logaddexp.reduce(list(path_scores.values()))
            for path, path_scores in paths.items()
        )

    indices, gradient = likelihood_gradient(
        replace(model, weights=weights), texts, labels, sequences
    )
    assert np.sum(gradient * direction[indices]) == pytest.approx(
        (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5
    )


def test_lexicon_and_priors_count_each_distinct_text_once(examples, model):
    distinct_texts = {
        (row.lang, row.text) for row in examples.collect() if row.lang in SYLLABLES
    }
    doc_freqs = Counter(
        (word, lang) for lang, text in distinct_texts for word in set(text.split())
    )
    vocabulary = [*dict.fromkeys(word for word, _ in doc_freqs), "unheard"]
    assert model.languages == list(SYLLABLES)
    actual = model.lexicon.look_up(split_letter_words(vocabulary), 3)
    assert actual.tolist() == [
        [doc_freqs[word, lang] for lang in SYLLABLES] for word in vocabulary
    ]
    lang_counts = Counter(lang for lang, _ in distinct_texts)
    assert np.exp(model.log_priors) == pytest.approx(
        [lang_counts[lang] / len(distinct_texts) for lang in SYLLABLES]
    )


def test_labels_words_in_long_code_switched_text(spark, model):
    rng = random.Random(25)
    runs = [
        (lang, _words(rng, lang, rng.randint(3, 40)))
        for lang in rng.choices(["aa", "bb", "bb", "cc"], k=9000)
    ]
    text = " ".join(word for _, run in runs for word in run)
    prediction = with_language(make_documents(spark, [text]), model).first().language
    labels = [
        span.lang
        for span in prediction.spans
        for _ in text[span.start : span.end].split()
    ]
    assert np.mean(np.array(labels) == [lang for lang, run in runs for _ in run]) > 0.99
    n_bb_letters = sum(len(word) for lang, run in runs for word in run if lang == "bb")
    assert (prediction.lang, prediction.score) == (
        "bb",
        pytest.approx(n_bb_letters / len(text.replace(" ", "")), abs=0.01),
    )


def test_ambiguous_word_is_labelled_from_context(spark, model):
    text = f"Kakina {SHARED_WORD} toraku; \U0001f375 schungei {SHARED_WORD} verkerü!"
    spans = with_language(make_documents(spark, [text]), model).first().language.spans
    expected = [
        ("aa", f"Kakina {SHARED_WORD} toraku"),
        ("bb", f"schungei {SHARED_WORD} verkerü"),
    ]
    assert [(span.lang, text[span.start : span.end]) for span in spans] == expected
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_texts_without_letters_are_undetermined_and_edge_case_rows_are_preserved(
    spark, model, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "12 \u2764\ufe0f \u0301 …", "kaki"]
    docs = with_clashing_columns(make_documents(spark, texts))
    save_language_model(spark, path := str(tmp_path / "model.npz"), model)
    rows = with_language(docs.union(docs), load_language_model(spark, path)).collect()
    assert len(rows) == 2 * len(texts) and preserves_clashing_columns(
        rows, but="language"
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.language.lang in SYLLABLES and 1 / 3 <= row.language.score <= 1
        else:
            assert row.language == ("und", 0, [])
    empty_model = train_language_model(docs.limit(0))
    assert {
        row.language.lang for row in with_language(docs, empty_model).collect()
    } == {"und"}


def test_training_sample_is_capped_and_independent_of_partitioning(examples):
    config = LanguageTrainingConfig(max_per_language=4, epochs=1)
    baseline, repartitioned = (
        train_language_model(docs, config)
        for docs in (examples, examples.repartition(5))
    )
    assert (
        np.array_equal(baseline.weights, repartitioned.weights)
        and baseline.lexicon.counts.max() == 4
    )


def test_oversized_model_raises_instead_of_truncating(examples, monkeypatch):
    monkeypatch.setattr(language_training, "MOST_LEXICON_ENTRIES", 100)
    with pytest.raises(ValueError, match="lower max_per_language"):
        train_language_model(examples)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    rows = query_duckdb(corpus, "FROM documents ORDER BY doc_id").fetchall()
    preds = sorted(model_jobs.document_languages(spark, corpus).collect())
    assert (
        np.mean(
            [
                pred.lang_pred == row[2]
                for pred, row in zip(preds, rows, strict=True)
                if pred.held_out
            ]
        )
        > 0.98
    )
    masked = [
        (*row[:2], "xx" if pred.held_out else row[2], None, None)
        for pred, row in zip(preds, rows, strict=True)
    ]
    masked_preds = sorted(
        model_jobs.document_languages(
            spark, write_corpus(spark, tmp_path, documents=masked)
        ).collect()
    )
    assert masked_preds == [pytest.approx(tuple(row)) for row in preds]
