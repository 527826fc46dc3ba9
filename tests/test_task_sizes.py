"""Task count must scale with row count while task size stays bounded, regardless of compression ratio."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows
from tillworth.functions import shuffles
from tillworth.operators.feed import upsert_lines
from tillworth.operators.history import (
    Purchases,
    AggregatedPurchases,
    build_raw_history,
)
from tillworth.plans import publishing, publishing_sql, refresh, refresh_sql
from tillworth.sources.stored import KeyedTable, StoredTable

ROWS, TASK_ROWS = 24_000, 1000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture(
    params=[("small_retail", 300), ("awkward", 3)], ids=lambda param: param[0]
)
def many_tasks(request, monkeypatch):
    """Return a data directory, with ROWS_PER_TASK lowered so its log and feed each span several tasks."""
    fixture_name, rows_per_task = request.param
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", rows_per_task)
    return request.getfixturevalue(fixture_name)


@pytest.fixture
def log(spark, small_tasks):
    """Return a log with one purchase per customer in each of three months."""
    return spark.range(ROWS, numPartitions=24).selectExpr(
        "id AS line_id",
        "id div 3 AS cust_key",
        "int(20170101 + id % 3 * 100) AS dt_key",
        "CAST(1 AS decimal(18,2)) AS gross",
    )


def _assert_partition_sizes_bounded(df, n_rows, partition_id_fn=F.spark_partition_id):
    sizes = df.withColumn("place", partition_id_fn()).toPandas().place.value_counts()
    assert sizes.sum() == n_rows
    assert sizes.max() < 1.5 * TASK_ROWS


@pytest.mark.parametrize("kind", [Purchases, AggregatedPurchases])
def test_purchase_history_has_bounded_partitions(log, kind):
    purchases = kind(log)
    _assert_partition_sizes_bounded(purchases.history(), ROWS)
    _assert_partition_sizes_bounded(purchases.until(2).history(), ROWS * 2 // 3)


def test_raw_history_has_bounded_partitions(log):
    _assert_partition_sizes_bounded(build_raw_history(log), ROWS)


def test_partitioned_write_has_bounded_file_sizes(spark, log, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.put_each(F.col("dt_key"), log)
    _assert_partition_sizes_bounded(table.read(), ROWS, F.input_file_name)


def test_backfill_matches_sql_with_many_tasks(spark, many_tasks):
    assert_matches_sql(
        publishing.clv_backfill(spark, many_tasks),
        many_tasks,
        publishing_sql.VALUE_HISTORY,
    )


def test_keyed_table_replace_and_upsert_have_bounded_file_sizes(
    spark, small_tasks, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(ROWS).selectExpr("id", "'old' AS value"))
    _assert_partition_sizes_bounded(table.read(), ROWS, F.input_file_name)
    table.upsert(
        spark.range(0, ROWS, 2).selectExpr(
            "id", "'new' AS value", "id % 4 = 0 AS gone"
        ),
        delete_flag="gone",
    )
    _assert_partition_sizes_bounded(table.read(), ROWS * 3 // 4, F.input_file_name)
    assert_rows(
        table.read(),
        [(key, "old" if key % 2 else "new") for key in range(ROWS) if key % 4],
    )


def test_keyed_table_reads_have_bounded_partitions_after_large_upsert(
    spark, small_tasks, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(ROWS).selectExpr("id", "'old' AS value"))
    table.upsert(spark.range(0, ROWS, 5).selectExpr("id", "'new' AS value"))
    for df, step in [
        (table.read(), 1),
        (table.lookup(spark.range(0, ROWS, 2)), 2),
        (table.written_since(1), 5),
    ]:
        _assert_partition_sizes_bounded(df, ROWS // step)
        assert_rows(
            df, [(key, "old" if key % 5 else "new") for key in range(0, ROWS, step)]
        )


def test_period_totals_refresh_matches_sql_with_many_tasks(spark, many_tasks):
    totals_df = refresh.refresh_period_totals(spark, many_tasks)
    assert_matches_sql(totals_df, many_tasks, refresh_sql.REFRESHED_PERIOD_TOTALS)


def test_large_upsert_into_log_has_bounded_partitions(log):
    updates_df = log.where("line_id % 4 = 0").withColumn(
        "line_id", F.expr("2 * line_id")
    )
    _assert_partition_sizes_bounded(
        upsert_lines(log.coalesce(2), updates_df), ROWS + ROWS // 8
    )


def test_small_upsert_does_not_shuffle_log(log, capsys):
    upsert_lines(log, log.where("line_id < 10")).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_clv_refresh_matches_sql_with_many_tasks(spark, many_tasks):
    assert_matches_sql(
        refresh.clv_refresh_merge(spark, many_tasks),
        many_tasks,
        refresh_sql.VALUE_CHANGES,
    )
