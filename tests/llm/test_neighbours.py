"""Test next-row pairing against a sorted list, and similarity estimates against full shingle sets."""

import hashlib
import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs, jobs_sql
from tillworth.llm.neighbours import similarity_report, with_next, with_next_sketch


def _shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_pairs_each_row_with_next_row_and_wraps_around(spark, size):
    ids = random.Random(21).sample(range(-(2**62), 2**61), size)
    ids += [*ids[:40], None, None, -(2**63), 2**63 - 1] * (size > 1)
    docs = with_clashing_columns(
        literal_table(spark, [(n, None) for n in ids], "doc_id bigint, text string")
    )
    rows = with_next(docs.repartition(5), "doc_id").collect()
    sorted_ids = sorted(ids, key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
    assert Counter((row.doc_id, row.next.doc_id) for row in rows) == Counter(
        zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1])
    )
    assert preserves_clashing_columns(rows, but="next")


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    rng = random.Random(22)
    short_doc_words = random_text(rng, 100).split()
    long_doc_words = random_text(rng, 30_000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(short_doc_words[n : n + 60]) for n in (0, 0, 5, 30)),
    ]
    texts += [" ".join(long_doc_words[n : n + 20_000]) for n in (0, 2000, 9000)]
    rows = [(-n, text, text and text[: len(text) // 2]) for n, text in enumerate(texts)]
    paired_df = with_next_sketch(
        literal_table(spark, rows, "doc_id bigint, text string, draft string")
    )
    report = similarity_report(paired_df, "draft")
    assert "Python" not in report._jdf.queryExecution().executedPlan().toString()
    actual = sorted(report.collect(), reverse=True)
    for row, (_, text, draft), next_text in zip(
        actual, rows, texts[1:] + texts[:1], strict=True
    ):
        shingles = _shingles(text)
        tolerance = 0.15 * (len(text or "") > 10_000)
        assert (row.n_chars, row.draft_sha256) == (
            len(text or ""),
            hashlib.sha256((draft or "").encode()).hexdigest(),
        )
        assert row.distinct_shingles == pytest.approx(len(shingles), rel=2 * tolerance)
        for name, other in (
            ("next", _shingles(next_text)),
            ("draft", _shingles(draft)),
        ):
            jaccard = (
                len(shingles & other) / len(shingles | other) if shingles | other else 1
            )
            assert row[f"near_{name}"] == pytest.approx(jaccard, abs=tolerance)
        assert row.kept_in_draft == pytest.approx(
            len(shingles & _shingles(draft)) / len(shingles) if shingles else 1,
            abs=tolerance,
        )
    assert (
        actual[len(EDGE_CASE_TEXTS)].fingerprint
        == actual[len(EDGE_CASE_TEXTS) + 1].fingerprint
    )


def test_report_pairs_match_reference_sql(spark, corpus):
    report = jobs.document_fingerprints(spark, corpus)
    assert_matches_sql(
        report.select("doc_id", "n_chars", "next_id"), corpus, jobs_sql.NEXT_DOCUMENTS
    )
