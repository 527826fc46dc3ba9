"""Tests for bottom-k sketches, validated against exact shingle sets."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import fingerprints
from tillworth.llm.fingerprints import (
    containment,
    distinct_shingles,
    resemblance,
    sketch,
)


def _shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def _estimated_and_exact_similarities(spark, pairs):
    sketches_df = literal_table(spark, pairs, "a string, b string").select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    estimates_df = sketches_df.select(
        resemblance(a, b), containment(a, b), distinct_shingles(a)
    )
    for row, (x, y) in zip(
        estimates_df.collect(), (map(_shingles, pair) for pair in pairs), strict=True
    ):
        yield row, (
            len(x & y) / len(x | y) if x | y else 1,
            len(x & y) / len(x) if x else 1,
            len(x),
        )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    text = random_text(random.Random(9), 100)
    pairs = [
        (text, text.upper()),
        (text[:200], text),
        (text, text[100:]),
        *product(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    for estimates, exact in _estimated_and_exact_similarities(spark, pairs):
        assert estimates == pytest.approx(exact)


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    rng = random.Random(10)
    shared_passages = [
        random_text(rng, n_words) for n_words in (0, 1000, 4000, 100_000)
    ]
    pairs = [
        (f"{random_text(rng, 2000)} {passage}", f"{passage} {random_text(rng, 1000)}")
        for passage in shared_passages
    ]
    for estimates, exact in _estimated_and_exact_similarities(spark, pairs):
        assert estimates[:2] == pytest.approx(exact[:2], abs=0.13)
        assert estimates[2] == pytest.approx(exact[2], rel=0.27)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_text(random.Random(11), 3000).split()
    chunks = [
        ("a", " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    df = literal_table(
        spark, [*chunks, *chunks, (None, None)], "source string, text string"
    )
    text = F.lit(" ".join(words))
    full_sketch, chunked_sketch = (
        spark.range(1).select(sketch(text), sketch(text, part_size=7)).first()
    )
    merged_df = fingerprints.merge_sketches_by(
        df.withColumn("sketch", sketch("text")), "source"
    )
    assert dict(merged_df.collect()) == {"a": full_sketch, None: []}
    assert (
        chunked_sketch == full_sketch and len(full_sketch) == fingerprints.SKETCH_SIZE
    )


def test_fingerprint_round_trips_without_python_udfs(spark, capsys):
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, random_text(random.Random(12), 500)])
    )
    round_trip_df = docs.select(
        sketch("text"),
        fingerprints.from_fingerprint(fingerprints.to_fingerprint(sketch("text"))),
    )
    assert all(before == after for before, after in round_trip_df.collect())
    assert round_trip_df.limit(0).collect() == []
    round_trip_df.explain()
    assert "Python" not in capsys.readouterr().out
