"""Test the latent purchase and spend models on synthetic customers that follow the model assumptions exactly."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import area_under_curve, query_pandas
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_sale, write_tables
from tillworth.operators.latent import (
    WEEKS_PER_MONTH,
    LatentModel,
    fit_latent_model,
    predict_customer_values,
    summarise_customer_purchases,
)
from tillworth.operators.logistic import UnfinishedFitError
from tillworth.plans.forecasts import probabilistic_clv, probabilistic_clv_backtest
from tillworth.plans.gaps_sql import GAPS
from tillworth.plans.history_sql import MONTH_INDEX
from tillworth.plans.inputs import read_purchases

PURCHASE_PARAMS = {"r": 0.8, "alpha": 6.0, "a": 0.7, "b": 3.0}
TRUE_MODEL = LatentModel(
    {"acquired": PURCHASE_PARAMS}, {"p": 4.0, "q": 3.0, "gamma": 30.0}
)
RFM_COLUMNS = ["cust_key", "x", "t_x", "t", "paid", "spent"]


@pytest.fixture(scope="module")
def customers():
    """Simulate RFM summaries with each customer's true alive status and purchase count for the next year."""
    rng, rows = np.random.default_rng(3), []
    for cust_key in range(12_000):
        age = rng.integers(30, 150)
        purchase_rate = rng.gamma(0.8, 1 / 6)
        dropout_prob = rng.beta(0.7, 3)
        n_repeats = min(rng.geometric(dropout_prob) - 1, 2000)
        purchase_times = np.cumsum(rng.exponential(1 / purchase_rate, n_repeats))
        observed = purchase_times[purchase_times <= age]
        spend = rng.gamma(4, 1 / rng.gamma(4, 1 / 30), len(observed) + 1).sum()
        n_holdout = (
            (purchase_times > age) & (purchase_times <= age + 12 * WEEKS_PER_MONTH)
        ).sum()
        rows.append(
            (
                cust_key,
                len(observed),
                observed.max(initial=0),
                age,
                len(observed) + 1,
                spend,
                len(observed) < n_repeats,
                n_holdout,
            )
        )
    return pd.DataFrame(rows, columns=[*RFM_COLUMNS, "is_alive", "coming"]).assign(
        origin="acquired"
    )


def test_fit_recovers_true_parameters(spark, customers):
    model = fit_latent_model(spark.createDataFrame(customers))
    assert model.purchases["acquired"] == pytest.approx(PURCHASE_PARAMS, rel=0.15)
    assert "existing" not in model.purchases
    assert model.spend == pytest.approx(TRUE_MODEL.spend, rel=0.15)


def test_predicted_values_scale_with_currency_unit(spark, small_retail):
    rfm_df = summarise_customer_purchases(read_purchases(spark, small_retail).lines)
    scaled_rfm_df = rfm_df.withColumn("spent", rfm_df.spent * 1e6)
    baseline_df, scaled_df = (
        predict_customer_values(df, fit_latent_model(df), 12, 0.05)
        for df in (rfm_df, scaled_rfm_df)
    )
    expected = baseline_df.select("cust_key", "expected_value").collect()
    assert_rows(
        scaled_df.selectExpr("cust_key", "expected_value / 1e6"), expected, 1e-5
    )


def test_fit_raises_on_non_convergence(spark, customers, monkeypatch):
    monkeypatch.setattr("tillworth.operators.latent._MAX_PASSES", 1)
    with pytest.raises(UnfinishedFitError):
        fit_latent_model(spark.createDataFrame(customers))


def test_alive_probabilities_and_expected_purchases_are_calibrated(spark, customers):
    predictions = (
        predict_customer_values(spark.createDataFrame(customers), TRUE_MODEL, 12, 0.0)
        .toPandas()
        .merge(customers)
    )
    quintile_means = predictions.groupby(
        pd.qcut(predictions.alive_pr, 5), observed=True
    ).mean(numeric_only=True)
    np.testing.assert_allclose(
        quintile_means.alive_pr, quintile_means.is_alive, atol=0.03
    )
    np.testing.assert_allclose(
        quintile_means.expected_purchases, quintile_means.coming, rtol=0.06, atol=0.03
    )
    np.testing.assert_allclose(
        predictions.expected_value,
        predictions.expected_purchases * predictions.expected_spend,
    )


@pytest.mark.parametrize(
    ("a", "b"), [(0.02, 3.0), (0.7, 3.0), (1.0, 3.0), (2.5, 3.0), (1e5, 4e5)]
)
def test_predictions_match_monte_carlo_estimates(spark, a, b):
    new_and_repeat_customers = [(1, 0, 0, 0, 0, 0.0), (2, 150, 160, 160, 9, 500.0)]
    rfm_pdf = pd.DataFrame(new_and_repeat_customers, columns=RFM_COLUMNS).assign(
        origin="acquired"
    )
    model = LatentModel(
        {"acquired": {**PURCHASE_PARAMS, "a": a, "b": b}}, TRUE_MODEL.spend
    )
    predictions = (
        predict_customer_values(spark.createDataFrame(rfm_pdf), model, 12, 0.05)
        .toPandas()
        .merge(rfm_pdf)
    )
    rng = np.random.default_rng(4)
    months = np.arange(13)
    for row in predictions.itertuples():
        rate, dropout_prob = rng.gamma(0.8 + row.x, 1 / (6 + row.t), 300_000), rng.beta(
            a, b + row.x + 1, 300_000
        )
        cum_purchases = [
            np.mean(
                -np.expm1(-rate * dropout_prob * month * WEEKS_PER_MONTH) / dropout_prob
            )
            for month in months
        ]
        discounted_purchases = np.diff(cum_purchases) @ 1.05 ** -months[1:]
        assert row.expected_purchases == pytest.approx(
            row.alive_pr * cum_purchases[-1], rel=0.01
        )
        assert row.expected_value == pytest.approx(
            row.alive_pr * discounted_purchases * row.expected_spend, rel=0.01
        )


def test_model_predicts_retail_holdout_year(spark, retail):
    purchases = read_purchases(spark, retail)
    calibration = purchases.until(purchases.today - 12)
    rfm_df = summarise_customer_purchases(calibration.lines)
    predictions = (
        predict_customer_values(rfm_df, fit_latent_model(rfm_df), 12, 0.0)
        .toPandas()
        .set_index("cust_key")
    )
    holdout_sql = f"""
        SELECT cust_key, count(DISTINCT running_week) AS n FROM ({GAPS})
        WHERE ymo > '{calibration.months.months[-1]}' GROUP BY cust_key"""
    actual = (
        query_pandas(retail, holdout_sql)
        .set_index("cust_key")
        .n.reindex(predictions.index, fill_value=0)
    )
    assert predictions.expected_purchases.sum() == pytest.approx(actual.sum(), rel=0.15)
    recency = predictions.active_weeks - predictions.age_weeks
    assert area_under_curve(predictions.alive_pr, actual > 0) > area_under_curve(
        recency, actual > 0
    )


def test_backtest_reports_holdout_actuals_and_predicts_within_tolerance(spark, retail):
    expected_sql = f"""
        WITH weeks AS (
            SELECT cust_key, running_week, is_later, sum(gross) AS gross
            FROM ({GAPS}) JOIN (SELECT ymo, j > max(j) OVER () - 12 AS is_later FROM ({MONTH_INDEX})) USING (ymo)
            GROUP BY ALL),
        customers AS (
            SELECT count(*) FILTER (NOT is_later) AS earlier, count(*) FILTER (is_later) AS later,
                   coalesce(sum(gross) FILTER (is_later AND gross > 0), 0)::DOUBLE AS spent
            FROM weeks GROUP BY cust_key)
        SELECT least(earlier - 1, 7)::INT AS repeat_purchases, count(*) AS customers,
               avg(later) AS actual_purchases, avg(spent) AS actual_value
        FROM customers WHERE earlier > 0 GROUP BY ALL"""
    backtest_df = probabilistic_clv_backtest(spark, retail)
    assert_matches_sql(
        backtest_df.drop("expected_purchases", "expected_value"), retail, expected_sql
    )
    pdf = backtest_df.toPandas()
    assert pdf.expected_value @ pdf.customers == pytest.approx(
        pdf.actual_value @ pdf.customers, rel=0.15
    )


def test_clv_is_finite_for_all_edge_case_customers(spark, awkward):
    expected_sql = f"""
        SELECT cust_key, count(DISTINCT running_week)::INT - 1 AS repeat_purchases,
               max(running_week) - min(running_week) AS active_weeks,
               max(max(running_week)) OVER () - min(running_week) AS age_weeks
        FROM ({GAPS}) GROUP BY cust_key"""
    clv_df = probabilistic_clv(spark, awkward).where(
        "alive_pr BETWEEN 0 AND 1 AND expected_value BETWEEN 0 AND 1e30"
    )
    assert_matches_sql(clv_df.select(clv_df.columns[:4]), awkward, expected_sql)


def test_clv_is_null_for_one_time_buyers_with_null_amounts(spark, tmp_path):
    source = write_tables(
        tmp_path,
        transaction_lines=[
            make_sale(n, n, 20170101 + 100 * n, None) for n in range(12)
        ],
    )
    predictions = probabilistic_clv(spark, source).toPandas()
    assert (
        predictions.expected_value.isna().all()
        and predictions.expected_purchases.between(0, 0.01).all()
    )


def test_saved_model_lists_parameters_at_bounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillworth.operators.latent._LOG_PARAMETER_LIMIT", 3.0)
    uniform_sales = [
        make_sale(n, n % 5, 20170101 + 100 * (n // 5), 1) for n in range(30)
    ]
    probabilistic_clv(
        spark,
        write_tables(tmp_path / "in", transaction_lines=uniform_sales),
        str(tmp_path / "out"),
    )
    saved_model = json.loads((tmp_path / "out" / "latent_model.json").read_text())
    params_at_limit = [
        name
        for name, value in saved_model["coefficients"].items()
        if abs(math.log(value)) == pytest.approx(3)
    ]
    assert saved_model["at_limit"] == params_at_limit != []
