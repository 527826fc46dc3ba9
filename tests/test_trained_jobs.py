"""Tests for sampling and training jobs: results must be reproducible from the sampled rows and saved outputs."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    FEATURES,
    PERIOD,
    assert_same_table,
    load_coefficients,
    query_pandas,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_sale, write_tables
from tillworth import Grain, Settings
from tillworth.operators.logistic import SingleClassError
from tillworth.plans import (
    churn,
    diagnostics,
    gaps_sql,
    history_sql,
    lifetimes_sql,
    profile_sql,
    samples,
    valuation,
)


@pytest.fixture(params=["retail", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def _assert_same_periods(actual, expected):
    columns = [*FEATURES, "churned"]
    assert_same_table(
        actual.set_index(PERIOD)[columns], expected.set_index(PERIOD)[columns]
    )


def _assert_scored_by(scored, beta, threshold):
    expected = brute_force.predict_probabilities(scored, beta)
    np.testing.assert_allclose(scored.yhat, expected, atol=1e-7)
    np.testing.assert_array_equal(
        scored.churn_pred, np.where(np.isnan(expected), np.nan, scored.yhat > threshold)
    )


@pytest.mark.parametrize(
    ("job", "labels_sql", "spans_sql", "original"),
    [
        (
            valuation.customer_clv,
            lifetimes_sql.ORIGINAL_LABELS,
            lifetimes_sql.ORIGINAL_LIFETIMES,
            True,
        ),
        (
            valuation.customer_clv_corrected,
            lifetimes_sql.CORRECTED_LABELS,
            lifetimes_sql.CORRECTED_LIFETIMES,
            False,
        ),
    ],
    ids=["original", "corrected"],
)
def test_clv_is_reproducible_from_saved_training_rows(
    spark, tables, tmp_path, job, labels_sql, spans_sql, original
):
    values = job(spark, tables, str(tmp_path)).toPandas().set_index("cust_key")
    labels = query_pandas(tables, labels_sql)
    scored = pd.read_parquet(tmp_path / "scored_periods")
    _assert_same_periods(scored, labels)
    assert scored.is_train.sum() == math.ceil(7 * len(labels) / 10)

    beta, std_errors = brute_force.logistic_fit(scored[scored.is_train])
    saved_coefs = load_coefficients(tmp_path / "churn_model.json")
    summary = (
        pd.read_parquet(tmp_path / "model_summary")
        .set_index("term")
        .loc[list(saved_coefs)]
    )
    assert (
        list(saved_coefs.values())
        == list(summary.estimate)
        == pytest.approx(beta, rel=1e-6)
    )
    assert list(summary.std_error) == pytest.approx(std_errors, rel=1e-3)
    assert set(summary.n_train) == {scored.is_train.sum()}

    holdout = pd.read_parquet(tmp_path / "holdout_scores")
    _assert_same_periods(holdout, scored[~scored.is_train])
    _assert_scored_by(holdout, beta, 0.02)
    _assert_scored_by(scored, beta, 0.023)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "customer_lifetime")), tables, spans_sql
    )
    expected = brute_force.customer_values(
        labels, query_pandas(tables, spans_sql), saved_coefs.values(), original
    )
    assert_same_table(values, expected)

    report = pd.read_parquet(tmp_path / "left_out_lines").iloc[0]
    assert report.n_lines - report.left_out == scored.num_sku.sum()


def test_clv_respects_settings_and_grain(spark, awkward, tmp_path):
    settings = Settings(
        seed=7, train_fraction=0.9, discount_rate=0.01, life_extension=3
    )
    values = valuation.customer_clv_corrected(
        spark, awkward, str(tmp_path), settings, Grain.MONTH
    ).toPandas()
    monthly_sql = history_sql.build_history_sql("transaction_lines", "ymo")
    lifetimes = query_pandas(
        awkward, lifetimes_sql.build_lifetimes_sql(monthly_sql, "j")
    )
    beta = load_coefficients(tmp_path / "churn_model.json").values()
    expected = brute_force.customer_values(
        query_pandas(awkward, monthly_sql), lifetimes, beta, False, 0.01, 3
    )
    assert_same_table(values.set_index("cust_key"), expected)
    assert pd.read_parquet(
        tmp_path / "scored_periods"
    ).is_train.mean() == pytest.approx(0.9, abs=0.002)


def test_line_model_trains_on_lines_and_computes_clv_from_weekly_history(
    spark, tables, tmp_path
):
    values = (
        valuation.compute_clv_with_line_model(spark, tables, str(tmp_path))
        .toPandas()
        .set_index("cust_key")
    )
    lines = query_pandas(tables, lifetimes_sql.LINE_LABELS)
    holdout = pd.read_parquet(tmp_path / "holdout_scores")
    training = lines[~lines.line_id.isin(holdout.line_id)]
    assert len(training) == math.ceil(7 * len(lines) / 10)
    saved_coefs = load_coefficients(tmp_path / "churn_model.json")
    assert list(saved_coefs.values()) == pytest.approx(
        brute_force.logistic_fit(training)[0], rel=1e-6
    )
    _assert_scored_by(holdout, saved_coefs.values(), 0.02)

    labels = query_pandas(tables, lifetimes_sql.ORIGINAL_LABELS)
    lifetimes = query_pandas(tables, lifetimes_sql.ORIGINAL_LIFETIMES)
    assert_same_table(
        values,
        brute_force.customer_values(
            labels, lifetimes, saved_coefs.values(), original=True
        ),
    )
    assert pd.read_parquet(tmp_path / "value_summary")[
        "median"
    ].item() == pytest.approx(values.clv_hat.median())
    assert_rows(
        churn.churn_model_fit_lines(spark, tables).select("term", "estimate"),
        saved_coefs.items(),
    )


def test_clv_sample_report_writes_all_tables_and_preserves_customer_values(
    spark, retail, tmp_path
):
    sample = (
        valuation.report_clv_sample(spark, retail, str(tmp_path))
        .toPandas()
        .set_index("cust_key")
    )
    population = pd.read_parquet(tmp_path / "customer_values").set_index("cust_key")
    assert len(sample) == sample.index.nunique() == 1000
    assert_same_table(sample, population.loc[sample.index])
    for name, sql in {
        "top_skus": profile_sql.TOP_SKUS,
        "interpurchase_bands": gaps_sql.ORIGINAL_BANDS,
    }.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), retail, sql)
    histogram_totals = (
        pd.read_parquet(tmp_path / "histograms").groupby("measure").n_values.sum()
    )
    missing_counts = (
        pd.read_parquet(tmp_path / "sample_missing").set_index("column_name").n_missing
    )
    n_present = pd.read_parquet(tmp_path / "sample_summary").n_present.item()
    assert histogram_totals["clv_hat"] == 1000 - missing_counts["clv_hat"] == n_present
    assert (
        histogram_totals["timelag"]
        == pd.read_parquet(tmp_path / "arithmetic_clv").periods.item()
    )


def test_scores_match_reference_fit_on_training_rows(spark, tables):
    scored = churn.score_all_periods(spark, tables).toPandas()
    holdout = churn.score_holdout(spark, tables).toPandas()
    _assert_same_periods(scored, query_pandas(tables, lifetimes_sql.ORIGINAL_LABELS))
    _assert_same_periods(holdout, scored[~scored.is_train])
    beta, _ = brute_force.logistic_fit(scored[scored.is_train])
    _assert_scored_by(scored, beta, 0.023)
    _assert_scored_by(holdout, beta, 0.02)
    p_alive = 1 - scored.yhat
    np.testing.assert_allclose(
        scored.alive_pr_rescale,
        (p_alive - p_alive.min()) / (p_alive.max() - p_alive.min()),
    )


def test_saved_model_can_be_reused_for_scoring(spark, awkward, tmp_path):
    summary = (
        churn.churn_model_fit(spark, awkward, str(tmp_path))
        .toPandas()
        .set_index("term")
    )
    scored = churn.score_saved_model(
        spark, awkward, model=str(tmp_path / "churn_model.json")
    ).toPandas()
    _assert_scored_by(scored, summary.estimate[["intercept", *FEATURES]], 0.023)


@pytest.mark.parametrize(
    "job",
    [
        valuation.customer_clv,
        churn.churn_model_fit_lines,
        diagnostics.churn_model_comparison,
        diagnostics.churn_cross_validation,
    ],
    ids=lambda job: job.__name__,
)
def test_log_too_short_for_churn_raises_single_class_error(spark, tmp_path, job):
    lines = [make_sale(n, n % 5, 20170101 + n % 9 * 100, n) for n in range(40)]
    with pytest.raises(SingleClassError, match="one class"):
        job(spark, write_tables(tmp_path, transaction_lines=lines))


def test_cross_validation_scores_customers_out_of_fold(spark, tables, tmp_path):
    scored = diagnostics.churn_cross_validation(spark, tables, str(tmp_path)).toPandas()
    _assert_same_periods(scored, query_pandas(tables, lifetimes_sql.CORRECTED_LABELS))
    assert scored.groupby("cust_key").fold.nunique().max() == 1
    fold_sizes = scored.groupby("fold").cust_key.nunique()
    assert list(fold_sizes.index) == [1, 2, 3, 4, 5]
    assert (fold_sizes - fold_sizes.mean()).abs().max() < 5 * math.sqrt(
        fold_sizes.sum() * 0.16
    )
    report = pd.read_parquet(tmp_path / "fold_models").set_index("fold")
    for fold, holdout in scored.groupby("fold"):
        beta, _ = brute_force.logistic_fit(scored[scored.fold != fold])
        np.testing.assert_allclose(
            holdout.yhat, brute_force.predict_probabilities(holdout, beta), atol=1e-7
        )
        assert report.log_loss[fold] == pytest.approx(
            brute_force.deviance(holdout, beta) / 2 / holdout.gross.count(), rel=1e-5
        )


def test_nested_model_deviance_matches_independent_fits(spark, tables):
    labels = query_pandas(tables, lifetimes_sql.CORRECTED_LABELS)
    features = [*FEATURES, "purchase_seq"]
    expected = []
    for size, term in enumerate(["intercept", *features]):
        deviance = brute_force.deviance(
            labels,
            brute_force.logistic_fit(labels, features[:size])[0],
            features[:size],
        )
        expected.append(
            (
                size + 1,
                term,
                int(labels.gross.count()),
                deviance,
                deviance + 2 * (size + 1),
            )
        )
    assert_rows(diagnostics.churn_model_comparison(spark, tables), expected)


def test_churn_model_is_fitted_per_acquisition_order_type(spark, tables):
    acquisition_sql = f"""
        SELECT * FROM ({lifetimes_sql.CORRECTED_LABELS})
        JOIN (SELECT cust_key, first(order_type ORDER BY sale_date, line_id) AS order_type
              FROM ({history_sql.DATED_LINES}) GROUP BY cust_key) USING (cust_key)"""
    expected = []
    for order_type, cohort in query_pandas(tables, acquisition_sql).groupby(
        "order_type", dropna=False
    ):
        training = cohort.dropna(subset="gross")
        fit_results = [None] * 5
        n_churned = int(training.churned.sum())
        if min(n_churned, len(training) - n_churned) >= 50:
            beta, _ = brute_force.logistic_fit(training)
            fit_results = [brute_force.deviance(training, beta), *beta]
        expected.append(
            (
                None if pd.isna(order_type) else order_type,
                len(training),
                n_churned,
                *fit_results,
            )
        )
    assert_rows(
        diagnostics.churn_model_by_order_type(spark, tables), expected, tolerance=1e-6
    )


def test_train_test_split_is_exact_disjoint_and_complete(spark, tables, tmp_path):
    split_df = samples.train_test_split(spark, tables, str(tmp_path))
    periods_sql = (
        f"SELECT cust_key, ymo, week, gross FROM ({history_sql.PURCHASE_HISTORY})"
    )
    assert_matches_sql(split_df.drop("is_train"), tables, periods_sql)
    training, holdout = (
        pd.read_parquet(tmp_path / name) for name in ("training", "holdout")
    )
    assert training.is_train.all() and not holdout.is_train.any()
    assert len(training) == math.ceil(7 * (len(training) + len(holdout)) / 10)


def test_customer_sampling_is_uniform_across_purchase_volumes(spark, retail):
    sampled_keys = samples.sample_customers(spark, retail).toPandas().cust_key
    customers_by_volume_sql = """
        SELECT cust_key FROM transaction_lines WHERE cust_key IS NOT NULL GROUP BY ALL ORDER BY count(*), cust_key"""
    customers = query_pandas(retail, customers_by_volume_sql).cust_key
    assert (
        len(sampled_keys)
        == sampled_keys.nunique()
        == customers.isin(sampled_keys).sum()
        == 5000
    )
    sample_rate = 5000 / len(customers)
    for decile in np.array_split(customers.isin(sampled_keys).to_numpy(), 10):
        assert abs(decile.mean() - sample_rate) < 5 * math.sqrt(
            sample_rate * (1 - sample_rate) / len(decile)
        )


@pytest.mark.parametrize("size", [40, 30_000])
def test_customer_sample_contains_complete_histories(spark, awkward, size):
    sampled_keys = (
        samples.sample_customers(spark, awkward, size=size).toPandas().cust_key
    )
    n_customers = query_pandas(
        awkward, "SELECT count(DISTINCT cust_key) AS n FROM transaction_lines"
    ).n.item()
    assert len(sampled_keys) == min(size, n_customers)
    sampled_lines_sql = f"FROM transaction_lines WHERE cust_key IN ({', '.join(map(str, sampled_keys))})"
    assert_matches_sql(
        samples.customer_sample_lines(spark, awkward, size=size),
        awkward,
        sampled_lines_sql,
    )
