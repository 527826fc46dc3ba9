"""Tests for stored tables, checked against a reference dict and under write failures."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows, query_duckdb
from tillworth.functions.literals import literal_table
from tillworth.plans.refresh import upsert_feed_batch
from tillworth.schemas import FEED
from tillworth.sources import stored
from tillworth.sources.stored import KeyedTable, StoredTable
from tillworth.sources.tables import read_log, read_table

SCHEMA = "key int, value string"


def test_upserts_and_deletes_match_reference_dict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "RANGE_GROWTH", 1)
    rng = random.Random(8)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    snapshots = {1: dict.fromkeys(range(10), "base")}
    table.replace(literal_table(spark, snapshots[1].items(), SCHEMA))
    for version in range(2, 9):
        changes = [
            (key, f"v{version}", rng.random() < 0.3) for key in rng.sample(range(16), 5)
        ]
        table.upsert(
            literal_table(spark, changes, f"{SCHEMA}, gone boolean"), delete_flag="gone"
        )
        merged = snapshots[version - 1] | {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        snapshots[version] = {key: value for key, value in merged.items() if value}
    assert len(table.latest.parts) > 1

    keys_df = literal_table(spark, zip([0, 0, 3, 12, 15, 99]), "key int")
    for version in (1, 2, 4, 8):
        assert_rows(table.read(version), snapshots[version].items())
        expected = [
            row for row in snapshots[version].items() if row[0] in (0, 3, 12, 15)
        ]
        assert_rows(table.lookup(keys_df, version), expected)
    assert_rows(KeyedTable(spark, str(tmp_path), ["key"]).read(), snapshots[8].items())
    assert_rows(
        table.written_since(6),
        [row for row in snapshots[8].items() if row[1] in ("v7", "v8")],
    )


def _count_parquet_rows(paths):
    return sum(
        pq.read_metadata(str(path).removeprefix("file:")).num_rows for path in paths
    )


def test_single_key_lookup_and_upsert_touch_only_one_key_range(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    update_df = literal_table(spark, [(123_456, "new")], SCHEMA)
    table.replace(spark.range(600_000).selectExpr("int(id) AS key", "'old' AS value"))
    assert 0 < _count_parquet_rows(table.lookup(update_df).inputFiles()) < 150_000
    parts_before = table.latest.parts
    table.upsert(update_df)
    assert len(table.latest.parts.items() - parts_before.items()) == 1
    table.upsert(update_df.limit(0))
    assert table.latest.version == 2


def test_write_amplification_does_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "RANGE_GROWTH", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    cumulative_rows = [0]
    table.create(spark.range(0).schema)
    for batch in range(40):
        table.upsert(spark.range(1000 * batch, 1000 * batch + 1000, numPartitions=1))
        cumulative_rows.append(_count_parquet_rows(tmp_path.rglob("part-*.parquet")))
    assert cumulative_rows[40] - cumulative_rows[30] < 1.5 * cumulative_rows[10]
    assert table.read().count() == 40_000


def test_small_upserts_accumulate_in_delta_parts_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "RANGE_GROWTH", 40)
    rng = random.Random(9)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    snapshots = {1: dict.fromkeys(range(600), "base")}
    max_parts_per_range = []
    table.replace(literal_table(spark, snapshots[1].items(), SCHEMA))
    hot_keys = rng.sample(range(-20, 620), 90)
    for version, keys in enumerate(
        [
            hot_keys,
            hot_keys[:20],
            hot_keys[:4],
            hot_keys[2:6],
            hot_keys[:30],
            range(0, 900, 2),
            hot_keys[:9],
        ],
        2,
    ):
        changes = [
            (key, f"v{version}", rng.choice((True, False, None))) for key in keys
        ]
        table.upsert(
            literal_table(spark, changes, f"{SCHEMA}, gone boolean"), delete_flag="gone"
        )
        merged = snapshots[version - 1] | {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        snapshots[version] = {key: value for key, value in merged.items() if value}
        max_parts_per_range.append(
            max(Counter(name.partition("@")[0] for name in table.latest.parts).values())
        )
        assert_rows(table.read(), snapshots[version].items())
        if version == 7:
            assert sum(table.latest.sizes.values()) == len(snapshots[7])
    assert max(max_parts_per_range) > 2 and max_parts_per_range[-2:] == [1, 2]

    keys_df = literal_table(spark, zip([None, *hot_keys[:40]]), "key int")
    for version in (4, 6, 8):
        assert_rows(
            table.lookup(keys_df, version),
            [row for row in snapshots[version].items() if row[0] in hot_keys[:40]],
        )
    assert_rows(
        table.written_since(5),
        [row for row in snapshots[8].items() if row[1] in ("v6", "v7", "v8")],
    )


def test_small_lookup_pushes_down_key_filter(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100))
    table.lookup(spark.range(7, 9)).explain("formatted")
    assert re.search(r"PushedFilters: .*In\(id, \[7,8\]\)", capsys.readouterr().out)


def test_month_of_daily_upserts_writes_fraction_of_table(spark, large_retail, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["line_id"])
    feed_df = read_table(spark, large_retail, FEED)
    table.replace(
        read_log(spark, large_retail).selectExpr(
            "*", "bigint(NULL) AS message_id", "'log' AS origin"
        )
    )
    n_log_rows = _count_parquet_rows(tmp_path.rglob("part-*.parquet"))
    first_days_sql = "SELECT DISTINCT sent_at::DATE FROM line_feed ORDER BY 1 LIMIT 30"
    days = [day for (day,) in query_duckdb(large_retail, first_days_sql).fetchall()]
    for day in days:
        upsert_feed_batch(table, feed_df.filter(f"date(sent_at) = '{day}'"))
    assert (
        _count_parquet_rows(tmp_path.rglob("part-*.parquet")) - n_log_rows
        < n_log_rows / 3
    )
    max_parts_per_range = max(
        Counter(name.partition("@")[0] for name in table.latest.parts).values()
    )
    assert max_parts_per_range <= math.log(n_log_rows, stored.PART_GROWTH)
    latest_sql = f"SELECT line_id, max(message_id) FROM line_feed WHERE sent_at::DATE <= '{days[-1]}' GROUP BY line_id"
    assert_rows(
        table.read().select("line_id", "message_id").dropna(),
        query_duckdb(large_retail, latest_sql).fetchall(),
    )
    assert table.read().filter("origin <> 'inserted'").count() == n_log_rows


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(literal_table(spark, [(1, "kept")], SCHEMA), batch=1)
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "IF(id = 7, raise_error('lost'), 'x') AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, batch=2)
    assert_rows(table.read(), [(1, "kept")])
    assert table.latest.notes == {"batch": 1}
    assert len(table.unused_folders()) == 1


def test_put_resolves_columns_by_name_and_overwrites_named_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.put_each(
        F.col("key"), literal_table(spark, [(1, "a"), (1, "a"), (2, "b")], SCHEMA)
    )
    table.put("2", literal_table(spark, [("c", 2)], "value string, key bigint"))
    assert_rows(table.read(), [(1, "a"), (1, "a"), (2, "c")])
    assert_rows(table.read(version=1), [(1, "a"), (1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="columns"):
        table.put("3", spark.range(1))


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
