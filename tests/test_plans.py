"""Test query plan properties that only matter at scale and cannot be detected from job output."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tillworth.operators.history import Purchases
from tillworth.plans import (
    churn,
    diagnostics,
    exports,
    history,
    lifetimes,
    profile,
    samples,
    segments,
    valuation,
    value_reports,
)
from tillworth.sources.tables import read_log


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the query plan of every Parquet write during the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_churn_labels_use_one_pruned_scan_and_partial_sum_before_two_shuffles(
    spark, small_retail, plan_of
):
    plan = plan_of(lifetimes.churn_labels(spark, small_retail))
    operators = re.findall(r"Exchange|partial_sum|FileScan|Join", plan)
    assert operators == ["Exchange", "Exchange", "partial_sum", "FileScan"]
    assert "ReadSchema: struct<cust_key:bigint,dt_key:int,gross:decimal(18,2)>" in plan


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (valuation.customer_clv, 1),
        (profile.sales_profile, 2),
        (valuation.arithmetic_clv, 3),
    ],
    ids=["customer_clv", "sales_profile", "arithmetic_clv"],
)
def test_log_scan_count_per_job(spark, small_retail, job, scans):
    log_df = read_log(spark, small_retail)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log_df.mapInArrow(count_rows, log_df.schema).createOrReplaceTempView("counted_log")
    job(spark, "table:counted_log").collect()
    assert rows_read.value == scans * log_df.count()


def test_loader_parses_each_line_once(spark, small_retail, written_plans):
    exports.load_tab_exports(spark, small_retail)
    assert sum("RLIKE" in plan for plan in written_plans) == 1


def test_cutoff_filter_is_pushed_down_to_scan(spark, small_retail, capsys):
    Purchases(read_log(spark, small_retail)).until(3).periods().explain("formatted")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(dt_key,20150531\)", capsys.readouterr().out
    )


def test_score_range_reuses_history_exchange(spark, small_retail, monkeypatch, plan_of):
    monkeypatch.setattr(churn.Output, "write", lambda self, name, df: df)
    scored_df = churn.score_saved_model(spark, small_retail)
    scored_df.collect()
    assert "ReusedExchange" in plan_of(scored_df)


def test_preview_limits_rows_per_file_before_shuffle(spark, small_retail, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(exports.preview_exports(spark, small_retail)),
    )


def test_line_level_windows_are_not_partitioned_by_customer_alone(
    spark, small_retail, plan_of
):
    plan = plan_of(lifetimes.build_line_churn_labels(spark, small_retail))
    windows = re.findall(r"Window \[row_number.*line_id.*", plan)
    assert windows and all("_slice" in window for window in windows)
    assert "Broadcast" not in plan


def test_customer_sample_is_written_without_shuffle(spark, small_retail, written_plans):
    samples.customer_sample_lines(spark, small_retail, size=100)
    assert "Exchange" not in written_plans[-1]


@pytest.mark.parametrize(
    "job",
    [
        profile.top_skus,
        profile.top_products,
        profile.log_validation,
        exports.export_rejects,
        history.customer_month_panel,
        diagnostics.churn_score_auc,
        segments.rfm_segments,
        value_reports.clv_summary,
        value_reports.clv_scenarios,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    spark, small_retail, written_plans, plan_of, job
):
    for plan in [plan_of(job(spark, small_retail)), *written_plans]:
        assert not re.search(r"CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
        assert not re.search(r"(Window|Sort) \[.*\n.*Exchange SinglePartition", plan)
