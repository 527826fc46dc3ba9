"""Tests for shared DataFrame helpers: salted joins, join pre-filtering, span expressions and sharding."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import make_documents
from tillworth.functions.literals import literal_table
from tillworth.llm import frames
from tillworth.llm.frames import join_dimension, split_join_candidates, store
from tillworth.llm.shards import apply_per_shard
from tillworth.llm.spans import SPANS_TYPE, merge_spans, replace_spans


@pytest.mark.usefixtures("cluster_like")
def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")
    counts_df = store(df.groupBy("key").agg(F.count("*").alias("n_rows")))
    joined_df = join_dimension(df, counts_df, "key", "id")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 9000


def test_small_materialized_dimension_joins_without_shuffle(spark, capsys):
    df = spark.range(3000).selectExpr("id", "id % 3 AS key")
    join_dimension(
        df, store(df.groupBy("key").agg(F.count("*").alias("n_rows"))), "key", "id"
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_undersized_join_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", 100)
    splits = split_join_candidates(spark.range(20_000), spark.range(1000), "id")
    candidates, unmatched = ({key for (key,) in df.collect()} for df in splits)
    assert (
        candidates ^ unmatched == set(range(20_000))
        and min(unmatched) >= 1000
        and len(unmatched) > 0.9 * 19_000
    )


def test_concurrent_writes_restore_session_conf(spark, monkeypatch):
    original_conf = spark.conf.get(frames._SHUFFLE_CLEANUP_CONF)
    write_started = threading.Semaphore(0)
    release_events = {"a": threading.Event(), "b": threading.Event()}

    def blocking_materialize(df):
        write_started.release()
        release_events[df.columns[0]].wait(60)
        return spark.conf.get(frames._SHUFFLE_CLEANUP_CONF)

    monkeypatch.setattr(frames, "materialize", blocking_materialize)
    with ThreadPoolExecutor(2) as pool:
        futures = {}
        for name in release_events:
            futures[name] = pool.submit(store, spark.range(1).toDF(name))
            write_started.acquire()
        for name, future in futures.items():
            release_events[name].set()
            assert future.result() == "true"
    assert spark.conf.get(frames._SHUFFLE_CLEANUP_CONF) == original_conf


def test_merges_nested_adjacent_and_unsorted_spans(spark):
    spans = [
        {"start": start, "end": end}
        for start, end in [(7, 8), (0, 4), (1, 2), (4, 5), (7, 8)]
    ]
    df = literal_table(
        spark, [("0123456789", spans)], f"text string, spans {SPANS_TYPE}"
    )
    assert (
        df.select(
            replace_spans(F.col("text"), merge_spans(F.col("spans")), "_")
        ).first()[0]
        == "_56_89"
    )


def test_only_single_text_shards_exceed_size_limit(spark):
    docs = make_documents(spark, ["x" * 500] * 40 + ["y" * 9000, None])
    shard_size = apply_per_shard(
        lambda texts: [sum(map(len, texts))] * len(texts),
        "int",
        "text",
        shard_bytes=2000,
    )
    assert all(
        size <= 2000 or size == len(text)
        for text, size in docs.select("text", shard_size).collect()
    )
