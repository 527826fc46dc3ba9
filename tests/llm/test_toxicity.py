"""Test maximal segments against a reference and the toxicity model on held-out data. The insults are synthetic."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import query_duckdb
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs, toxicity
from tillworth.llm.segments import maximal_segments
from tillworth.llm.tables import LABELS
from tillworth.llm.toxicity import (
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    train_toxicity_model,
    with_toxicity,
)

INSULTS = ("zurk", "zäxtish", "vrash", "quiffet")


def _reference_maximal_segments(scores, start, end):
    """Find the shortest highest-scoring segment by brute force, then recurse on its left and right."""
    segments = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    score, _, i, j = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *_reference_maximal_segments(scores, start, i),
            (i, j, score),
            *_reference_maximal_segments(scores, j, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_reference(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -2) == _reference_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    texts = [
        f"{random_text(rng, 20)} {' '.join(rng.sample(INSULTS, 2 * (n % 5 == 0)))}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(408)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity_model(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        literal_table(spark, labels, LABELS.schema),
    )


def test_finds_byte_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(8)
    passages = ["ZURK, you ZÄXTISH vrash zurk", "quiffet and vrash, zurk quiffets"]
    text = f"{random_text(rng, 30_000)} {passages[0]} {random_text(rng, 30_000)} {passages[1]}"
    result = with_toxicity(make_documents(spark, [text]), model).first().toxicity
    assert [
        text.encode()[passage.start : passage.end].decode()
        for passage in result.passages
    ] == passages
    assert result.score > 0.5 and all(
        passage.e_value < 0.01 for passage in result.passages
    )


def test_edge_case_rows_pass_toxicity_filter(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "zurk vrash"])
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", docs.doc_id * None))
    scored = with_toxicity(docs, model).collect()
    assert all(
        0 < row.toxicity.score <= 1 for row in scored
    ) and preserves_clashing_columns(scored, but="toxicity")
    clean_rows = drop_toxic(docs, model).collect()
    assert len(clean_rows) == 3 * len(EDGE_CASE_TEXTS) and preserves_clashing_columns(
        clean_rows
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "one class"]
)
def test_model_without_toxic_examples_drops_nothing(spark, labels, tmp_path):
    docs = make_documents(spark, ["zurk vrash", "hello", None])
    path = str(tmp_path / "model.json")
    trained = train_toxicity_model(docs, literal_table(spark, labels, LABELS.schema))
    save_toxicity_model(spark, path, trained)
    assert (
        drop_toxic(docs, trained).count()
        == drop_toxic(docs, load_toxicity_model(spark, path)).count()
        == 3
    )


def test_training_deduplicates_rows(spark):
    rng = random.Random(9)
    docs = make_documents(
        spark, ["zurk the harmless teapot", *(random_text(rng, 20) for _ in range(50))]
    )
    labels = literal_table(spark, [(n, int(n == 0)) for n in range(51)], LABELS.schema)
    duplicated_df = docs.selectExpr("*", "explode(sequence(1, IF(doc_id = 0, 25, 1)))")
    assert len(train_toxicity_model(duplicated_df, labels).terms) == 0


def _train_model(spark, texts, labels):
    return train_toxicity_model(
        make_documents(spark, texts),
        literal_table(spark, enumerate(labels), LABELS.schema),
    )


def _reference_segment_scorer(texts, labels):
    """Return a function that scores a text's maximal segments, leave-one-out if given its training label."""

    def extract_terms(word):
        return ("word", word), ("stem", word[:6])

    doc_freqs = [Counter(), Counter()]
    for text, label in zip(texts, labels, strict=True):
        doc_freqs[label].update(
            {term for word in text.encode().split() for term in extract_terms(word)}
        )
    totals = [counts.total() + 1 for counts in doc_freqs]
    shares = [total / sum(totals) for total in totals]

    def log_odds(term, train_label=None):
        n = [
            max(doc_freqs[label][term] - (label == train_label), 0) for label in (0, 1)
        ]
        g_statistic = 2 * sum(
            k * math.log(k / (share * sum(n)))
            for k, share in zip(n, shares, strict=True)
            if k
        )
        odds = (n[1] / shares[1] + 1) / (n[0] / shares[0] + 1)
        return math.log(odds) if min(odds, g_statistic) >= 16 else 0

    pooled = [
        1
        - sum(n for term, n in doc_freqs[label].items() if log_odds(term))
        / totals[label]
        for label in (0, 1)
    ]

    def score_segments(text, train_label=None):
        max_log_odds = (
            max(log_odds(term, train_label) for term in extract_terms(word))
            for word in text.encode().split()
        )
        scores = [score or math.log(pooled[1] / pooled[0]) for score in max_log_odds]
        return [
            score for *_, score in _reference_maximal_segments(scores, 0, len(scores))
        ]

    return score_segments


def test_scores_match_reference_implementation(spark):
    rng = random.Random(10)
    labels = [int(n % 4 == 0) for n in range(300)]

    def make_text(n_insults):
        words = [
            *random_text(rng, rng.randint(10, 30)).split(),
            *rng.choices(INSULTS, k=n_insults),
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [
        make_text(rng.randint(0, 4) if label else int(n % 50 == 1))
        for n, label in enumerate(labels)
    ]
    trained = _train_model(spark, texts, labels)
    score_segments = _reference_segment_scorer(texts, labels)
    clean_texts = [text for text, label in zip(texts, labels, strict=True) if not label]
    excesses = [
        score - math.log(16)
        for text in clean_texts
        for score in score_segments(text, 0)
    ]
    decay = (len(excesses) + 1) / (sum(excesses) + 1)
    rate = (len(excesses) + 1) / (len(" ".join(clean_texts).split()) + 1)

    def compute_evidence(text, train_label=None):
        e_values = (
            rate * len(text.split()) * math.exp(-decay * (s - math.log(16)))
            for s in score_segments(text, train_label)
        )
        return sum(-math.log(e_value) for e_value in e_values if e_value < 1)

    def predict_probability(log_evidence):
        return 1 / (1 + math.exp(-trained.intercept - trained.slope * log_evidence))

    # At the optimum, the gradient of the log-likelihood equals that of the penalty.
    points = [
        (round(math.log1p(compute_evidence(*example)), 2), example[1])
        for example in zip(texts, labels, strict=True)
    ]
    points += [(0, 0), (math.log(101), 1)]
    gradient = [
        sum((label - predict_probability(x)) * x**power for x, label in points)
        for power in (0, 1)
    ]
    assert excesses and gradient == pytest.approx(
        [trained.intercept, trained.slope], abs=1e-5
    )
    unseen_texts = [make_text(n % 5) for n in range(40)]
    actual = [
        row.toxicity[:2]
        for row in sorted(
            with_toxicity(make_documents(spark, unseen_texts), trained).collect()
        )
    ]
    assert actual == [
        pytest.approx(
            (
                predict_probability(math.log1p(compute_evidence(text))),
                compute_evidence(text),
            )
        )
        for text in unseen_texts
    ]


def test_training_keeps_all_texts_with_shared_footer(spark):
    rng = random.Random(11)
    labels = [int(n % 5 == 0) for n in range(328)]
    footer = random_text(rng, 400)
    rare_insults = [f"xq{n}" for n in range(8)]
    # Each insult is rare enough that dropping or down-weighting any of its texts would make it insignificant.
    texts = [
        f"{random_text(rng, 9)} {rare_insults[n % 8] * toxic} {random_text(rng, 9)} {footer}"
        for n, toxic in enumerate(labels)
    ]
    labels_df = literal_table(spark, enumerate(labels), LABELS.schema)
    assert (
        toxicity._build_training_examples(
            make_documents(spark, texts), labels_df, toxicity.DEFAULT_TRAINING_CONFIG
        ).count()
        == 328
    )
    unseen_docs = make_documents(
        spark,
        [
            f"{random_text(rng, 9)} {word} {word} {footer}"
            for word in (*rare_insults, "")
        ],
    )
    assert [
        row.doc_id
        for row in drop_toxic(unseen_docs, _train_model(spark, texts, labels)).collect()
    ] == [len(rare_insults)]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    rng = random.Random(12)
    benign_text = " ".join(f"teapot{n}"[::-1] for n in range(80))
    texts = [f"{benign_text} zurk {random_text(rng, 3)}" for _ in range(200)] + [
        f"{random_text(rng, 20)} zurk" for _ in range(30)
    ]
    trained = _train_model(
        spark, texts + [random_text(rng, 80) for _ in range(300)], [1] * 230 + [0] * 300
    )
    assert [
        row.text
        for row in drop_toxic(
            make_documents(spark, [benign_text, "zurk zurk"]), trained
        ).collect()
    ] == [benign_text]


def test_score_increases_with_insult_count(spark, model):
    rows = sorted(
        with_toxicity(
            make_documents(spark, ["zurk " * n for n in (0, 1, 30, 100, 1000)]), model
        ).collect()
    )
    assert all(
        previous.toxicity.score < current.toxicity.score
        for previous, current in zip(rows, rows[1:])
    )


def test_exceeding_term_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_TERMS", 1)
    with pytest.raises(ValueError, match="2 telling terms"):
        _train_model(
            spark,
            [f"{'zurk ' * (n < 20)}w{n}" for n in range(200)],
            [int(n < 20) for n in range(200)],
        )


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "zurk and vrash"])
    path = str(tmp_path / "model.json")
    save_toxicity_model(spark, path, model)
    before, after = (
        sorted(with_toxicity(docs, m).collect())
        for m in (model, load_toxicity_model(spark, path))
    )
    assert before == after and before[-1].toxicity.passages


@pytest.mark.parametrize(
    ("tables", "least_caught"), [("corpus", 0.65), ("large_corpus", 0.9)]
)
def test_held_out_recall_and_false_positive_rate(spark, request, tables, least_caught):
    corpus_dir = request.getfixturevalue(tables)
    labels = dict(
        query_duckdb(corpus_dir, "SELECT doc_id, toxic FROM labels").fetchall()
    )
    held_out_rows = [
        row
        for row in jobs.toxicity_scores(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert confusion_matrix[1, 1] >= least_caught * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= confusion_matrix[0, 0] / 500


def test_held_out_labels_do_not_leak_into_scores(spark, small_corpus, tmp_path):
    before = sorted(jobs.toxicity_scores(spark, small_corpus).collect())
    held_out_ids = {row.doc_id for row in before if row.held_out}
    true_labels = query_duckdb(
        small_corpus, "SELECT doc_id, toxic FROM labels"
    ).fetchall()
    labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in true_labels
    ]
    flipped_corpus = write_corpus(
        spark,
        tmp_path,
        documents=query_duckdb(small_corpus, "FROM documents").fetchall(),
        labels=labels,
    )
    assert sorted(jobs.toxicity_scores(spark, flipped_corpus).collect()) == before
