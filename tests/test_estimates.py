"""Accuracy tests for sketches, bootstrap intervals, clustering and forecasts."""

import math
from decimal import Decimal
from itertools import batched

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.brute_force import area_under_curve, assert_same_table, query_pandas
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_sale, write_tables
from tillworth.operators import sketches
from tillworth.operators.history import ShortLogError
from tillworth.plans import forecasts, profile, segments, value_reports
from tillworth.plans.history_sql import DATED_LINES, PURCHASE_HISTORY
from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES
from tillworth.sources.tables import read_log

AGED_LINES = f"SELECT *, max(j) OVER () - j AS months_ago FROM ({DATED_LINES})"


@pytest.fixture(params=["retail", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_within_tolerance(spark, tables):
    exact_sql = f"""
        SELECT ['month_type', 'month', 'type', 'all'][grouping(ymo, order_type) + 1], ymo, order_type, count(*),
               count(DISTINCT cust_key)
        FROM ({DATED_LINES}) GROUP BY CUBE (ymo, order_type)"""
    exact_counts = {
        tuple(row[:4]): row[4]
        for row in query_pandas(tables, exact_sql).itertuples(index=False)
    }
    estimates = {
        row[:4]: row.customers
        for row in profile.approx_active_customers(spark, tables).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[group] - count), count) for group, count in exact_counts.items()
    ]
    assert all(error <= max(0.1 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.95


def test_approx_cart_quartiles_within_rank_tolerance(spark, tables):
    gross_by_month = (
        query_pandas(tables, PURCHASE_HISTORY)
        .dropna(subset="gross")
        .groupby("ymo")
        .gross
    )
    monthly_stats = profile.approx_cart_quartiles(spark, tables).collect()
    assert len(monthly_stats) == gross_by_month.ngroups
    for row in monthly_stats:
        values = gross_by_month.get_group(row.ymo)
        assert (row.n_periods, row.min_gross, row.max_gross) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:], strict=True):
            assert (values.astype(float) < estimate).sum() <= (quantile + 0.01) * len(
                values
            ) + 1
            assert (values.astype(float) <= estimate).sum() >= (quantile - 0.01) * len(
                values
            ) - 1


@pytest.mark.usefixtures("cluster_like")
def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)
    counts = {"leader": 30_000, "on the limit": 500, "below": 399, None: 5000}
    skus = [sku for sku, count in counts.items() for _ in range(count)] + [
        f"rare {n}" for n in range(69_101)
    ]
    np.random.default_rng(1).shuffle(skus)
    lines = [
        (line_id, 1, 20170101, sku, None, None, 1, None)
        for line_id, sku in enumerate(skus)
    ]
    for batch in batched(lines, 25_000):
        write_tables(tmp_path, transaction_lines=batch)
    frequent_skus = profile.approx_frequent_skus(spark, str(tmp_path)).collect()
    assert {(row.sku, row.total_lines) for row in frequent_skus} == {
        ("leader", 100_000),
        ("on the limit", 100_000),
    }
    assert all(abs(row.est_lines - counts[row.sku]) <= 100 for row in frequent_skus)


def test_bootstrap_interval_matches_analytic_standard_error(spark, retail):
    customer_value_sql = f"""
        SELECT min(year) AS entry, coalesce(sum(gross), 0)::DOUBLE AS value FROM ({DATED_LINES}) GROUP BY cust_key"""
    values_by_cohort = query_pandas(retail, customer_value_sql).groupby("entry").value
    cohorts = value_reports.arithmetic_clv_interval(spark, retail).collect()
    assert len(cohorts) == values_by_cohort.ngroups
    for cohort in cohorts:
        values = values_by_cohort.get_group(cohort.entry_year)
        std_error = values.std(ddof=0) / math.sqrt(len(values))
        assert (cohort.customers, cohort.mean_value) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert cohort.std_error == pytest.approx(std_error, rel=0.3)
        assert 0.5 < (cohort.mean_value - cohort.lwr) / std_error < 4.5
        assert 0.5 < (cohort.upr - cohort.mean_value) / std_error < 4.5


def test_bootstrap_interval_has_zero_width_for_single_customer_cohort(spark, tmp_path):
    source = write_tables(
        tmp_path,
        transaction_lines=[
            make_sale(1, 1, 20170101, 8),
            make_sale(2, 2, 20180101, None),
        ],
    )
    expected = [(2017, 1, 8.0, 0.0, 8.0, 8.0), (2018, 1, 0.0, 0.0, 0.0, 0.0)]
    assert_rows(value_reports.arithmetic_clv_interval(spark, source), expected)


def test_clustering_converges_with_low_inertia(spark, tables, tmp_path):
    clusters_df = segments.customer_clusters(spark, tables, str(tmp_path))
    features_sql = f"SELECT cust_key, currentperiod, npurchases, histvalue FROM ({CORRECTED_LIFETIMES})"
    assert_matches_sql(clusters_df.drop("cluster_no"), tables, features_sql)
    pdf = clusters_df.toPandas()
    log_value = np.log1p(pdf.histvalue.astype(float).clip(0))
    features = np.column_stack([pdf.currentperiod, np.log(pdf.npurchases), log_value])
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[pdf.cluster_no == cluster_no].mean(0) for cluster_no in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) + 1 == pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster_no - 1].sum()
        <= 0.5 * (features**2).sum()
    )
    saved_sizes = (
        pd.read_parquet(tmp_path / "cluster_centres").set_index("cluster_no").customers
    )
    assert saved_sizes.to_dict() == pdf.cluster_no.value_counts().to_dict()


def test_clustering_is_independent_of_row_order_and_file_layout(
    spark, awkward, tmp_path
):
    lines = made_up.make_edge_case_tables()["transaction_lines"][::-1]
    for batch in (lines[:700], lines[700:]):
        write_tables(tmp_path, transaction_lines=batch)
    assert_rows(
        segments.customer_clusters(spark, str(tmp_path)),
        segments.customer_clusters(spark, awkward).collect(),
    )


@pytest.mark.parametrize(
    "amounts", [[10], [10, 10, 11, 12], [10] * 300 + [11, 12, 13, 5000]], ids=len
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, amounts):
    source = write_tables(
        tmp_path,
        transaction_lines=[
            make_sale(n, n, 20170101, gross) for n, gross in enumerate(amounts)
        ],
    )
    clusters = (
        segments.customer_clusters(spark, source)
        .select("histvalue", "cluster_no")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster_no for row in clusters) == list(
        range(1, len(set(amounts)) + 1)
    )


def test_churn_forecast_covers_customers_active_at_cutoff(spark, awkward):
    expected_sql = f"""
        SELECT cust_key, min(months_ago - 9) FILTER (months_ago >= 9) AS idle_months,
               (min(months_ago) >= 9)::INT AS churned
        FROM ({AGED_LINES}) GROUP BY cust_key HAVING idle_months <= 8"""
    forecast_df = forecasts.churn_forecast(spark, awkward)
    assert_matches_sql(
        forecast_df.where("yhat BETWEEN 0 AND 1").drop("yhat"), awkward, expected_sql
    )


def test_churn_forecast_outperforms_baselines(spark, retail, tmp_path):
    pdf = forecasts.churn_forecast(spark, retail, str(tmp_path)).toPandas()
    auc_scores = [
        area_under_curve(pdf[name], pdf.churned) for name in ("yhat", "idle_months")
    ]
    mse_scores = [((pdf.yhat - pdf.churned) ** 2).mean(), pdf.churned.var(ddof=0)]
    assert auc_scores[0] > auc_scores[1] and mse_scores[0] < mse_scores[1]
    metrics = pd.read_parquet(tmp_path / "test_metrics").set_index("predictor")
    assert list(metrics.auc[["model", "idle_months", "constant"]]) == pytest.approx(
        [*auc_scores, 0.5]
    )
    assert list(metrics.mean_squared_error[["model", "constant"]]) == pytest.approx(
        mse_scores
    )


def test_spend_forecast_covers_customers_known_at_cutoff(spark, awkward):
    expected_sql = f"""
        SELECT cust_key, coalesce(sum(gross) FILTER (months_ago BETWEEN 12 AND 23), 0)::DECIMAL(28,2) AS past_spend,
               coalesce(sum(gross) FILTER (months_ago < 12), 0)::DECIMAL(28,2) AS actual_spend
        FROM ({AGED_LINES}) GROUP BY cust_key HAVING max(months_ago) >= 12"""
    forecast_df = forecasts.future_spend_forecast(spark, awkward)
    assert_matches_sql(
        forecast_df.where("predicted_spend BETWEEN 0 AND 1e30").drop("predicted_spend"),
        awkward,
        expected_sql,
    )


def test_spend_forecast_outperforms_prior_year_baseline(spark, retail, tmp_path):
    pdf = (
        forecasts.future_spend_forecast(spark, retail, str(tmp_path))
        .toPandas()
        .astype(float)
    )
    mae_scores = [
        (pdf[name] - pdf.actual_spend).abs().mean()
        for name in ("predicted_spend", "past_spend")
    ]
    rank_corr = pdf.rank().corr().actual_spend
    assert (
        mae_scores[0] < mae_scores[1]
        and rank_corr.predicted_spend > rank_corr.past_spend
    )
    assert 0.5 < pdf.predicted_spend.sum() / pdf.actual_spend.sum() < 2
    metrics = pd.read_parquet(tmp_path / "test_metrics").set_index("predictor")
    assert list(metrics.mean_absolute_error[["model", "past_spend"]]) == pytest.approx(
        mae_scores
    )


@pytest.mark.parametrize(
    ("job", "horizon", "column"),
    [
        (forecasts.churn_forecast, 9, "yhat"),
        (forecasts.future_spend_forecast, 12, "predicted_spend"),
    ],
    ids=["churn", "spend"],
)
def test_post_cutoff_data_does_not_leak_into_forecast(
    spark, small_retail, tmp_path, job, horizon, column
):
    log_pdf = query_pandas(
        small_retail,
        f"SELECT line_id, cust_key, dt_key, gross, months_ago FROM ({AGED_LINES})",
    )
    log_pdf.loc[log_pdf.months_ago < horizon, ["cust_key", "gross"]] = 1, Decimal(999)
    altered_source = write_tables(
        tmp_path,
        transaction_lines=[
            make_sale(*row[:4]) for row in log_pdf.itertuples(index=False)
        ],
    )
    before, after = (
        job(spark, source).toPandas().set_index("cust_key")
        for source in (small_retail, altered_source)
    )
    assert_same_table(after[[column]], before[[column]])


def _recent_months_source(spark, source, months):
    """Return a temp view source with the last `months` months of a log that ends in October 2018."""
    start_month = pd.Period("2018-11") - months
    read_log(spark, source).where(
        f"dt_key >= {start_month.strftime('%Y%m01')}"
    ).createOrReplaceTempView("recent_sales")
    return "table:recent_sales"


XFAIL_SHORT_HISTORY = pytest.mark.xfail(
    strict=True, reason="Five months before the cutoff rank worse than idleness alone."
)


@pytest.mark.parametrize(
    "months", [pytest.param(14, marks=XFAIL_SHORT_HISTORY), 15, 18, 24, 26, 44]
)
def test_churn_forecast_accuracy_with_short_history(spark, large_retail, months):
    pdf = forecasts.churn_forecast(
        spark, _recent_months_source(spark, large_retail, months)
    ).toPandas()
    mean_churned_ranks = pdf.rank()[pdf.churned == 1].mean()
    assert (mean_churned_ranks.yhat - mean_churned_ranks.idle_months) / (
        pdf.churned == 0
    ).sum() > -0.02
    assert ((pdf.yhat - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


@pytest.mark.parametrize("months", [14, 16, 18, 24, 26, 44])
def test_spend_forecast_accuracy_with_short_history(spark, large_retail, months):
    pdf = (
        forecasts.future_spend_forecast(
            spark, _recent_months_source(spark, large_retail, months)
        )
        .toPandas()
        .astype(float)
    )
    mae_scores = pdf.sub(pdf.actual_spend, axis=0).abs().mean()
    rank_corr = pdf.rank().corr().actual_spend
    assert mae_scores.predicted_spend < mae_scores.past_spend
    assert rank_corr.predicted_spend > rank_corr.past_spend - 0.02
    assert 0.5 < pdf.predicted_spend.sum() / pdf.actual_spend.sum() < 2


def test_churn_forecast_raises_on_insufficient_history(spark, tmp_path):
    source = write_tables(
        tmp_path,
        transaction_lines=[
            make_sale(n, n % 4, 20170101 + n % 10 * 100, 5) for n in range(30)
        ],
    )
    with pytest.raises(ShortLogError, match="two months"):
        forecasts.churn_forecast(spark, source)


@pytest.mark.parametrize(
    "job",
    [
        profile.approx_active_customers,
        profile.approx_cart_quartiles,
        profile.approx_frequent_skus,
        value_reports.arithmetic_clv_interval,
        segments.customer_clusters,
        forecasts.churn_forecast,
        forecasts.future_spend_forecast,
        forecasts.probabilistic_clv,
        forecasts.probabilistic_clv_backtest,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_log_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_outlier_month_does_not_inflate_spend_forecast(spark, tmp_path):
    date_keys = [
        year * 10000 + month * 100 + 1
        for year in (2016, 2017)
        for month in range(1, 13)
    ]
    lines = [
        make_sale(10 * dt_key + cust_key, cust_key, dt_key, 20)
        for dt_key in date_keys
        for cust_key in (1, 2)
    ]
    source = write_tables(
        tmp_path, transaction_lines=[*lines, make_sale(0, 2, 20160505, 1_000_000)]
    )
    baseline, with_outlier = (
        row.predicted_spend
        for row in forecasts.future_spend_forecast(spark, source).collect()
    )
    assert baseline == with_outlier > 0
