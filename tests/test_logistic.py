"""Test logistic regression against MLlib and NumPy, and on ill-conditioned or degenerate inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tests import brute_force
from tests.brute_force import FEATURES
from tillworth.operators.churn import fit_per_segment, model_summary
from tillworth.operators.logistic import SingleClassError, fit_logistic


def _simulate_periods(size=2000, gross_effect=-0.01, seed=5):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "timelag": rng.poisson(2, size),
            "lifetime_seq": rng.integers(1, 40, size),
            "gross": rng.gamma(2, 30, size),
        }
    )
    return pdf.assign(
        churned=rng.binomial(
            1, brute_force.predict_probabilities(pdf, [-1.5, 0.3, -0.04, gross_effect])
        )
    )


def _fit(spark, pdf):
    return fit_logistic(spark.createDataFrame(pdf), FEATURES, "churned")


def test_model_summary_matches_mllib(spark):
    df = spark.createDataFrame(_simulate_periods())
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    mllib_model = GeneralizedLinearRegression(
        family="binomial", labelCol="churned", tol=1e-12
    ).fit(assembled_df)
    mllib_summary = mllib_model.summary
    summary = model_summary(
        spark, fit_logistic(df, FEATURES, "churned"), 2000
    ).toPandas()
    summary = summary.set_index("term").loc[[*FEATURES, "intercept"]]
    assert list(summary.estimate) == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], rel=1e-8
    )
    assert list(summary.std_error) == pytest.approx(
        mllib_summary.coefficientStandardErrors, rel=1e-4
    )
    assert list(summary.p_value) == pytest.approx(
        mllib_summary.pValues, rel=1e-2, abs=1e-14
    )
    fit_stats = summary.iloc[0][
        ["null_deviance", "residual_deviance", "aic", "df_null", "df_residual"]
    ]
    expected = [
        mllib_summary.nullDeviance,
        mllib_summary.deviance,
        mllib_summary.aic,
        1999,
        mllib_summary.residualDegreeOfFreedom,
    ]
    assert list(fit_stats) == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("gross_effect", [-0.01, 0.01])
@pytest.mark.parametrize("giant", [1e6, 1e11])
def test_outlier_account_does_not_cause_premature_convergence(
    spark, giant, gross_effect
):
    outliers_pdf = _simulate_periods(200, seed=6).assign(
        churned=0, gross=lambda pdf: giant * (1 + pdf.gross / 300)
    )
    train_pdf = pd.concat([_simulate_periods(gross_effect=gross_effect), outliers_pdf])
    fit = _fit(spark, train_pdf)
    beta, _ = brute_force.logistic_fit(train_pdf)
    assert fit.deviance == pytest.approx(
        brute_force.deviance(train_pdf, beta), rel=1e-9
    )
    assert list(fit.model.coefficients.values()) == pytest.approx(beta, rel=1e-5)


@pytest.mark.parametrize(
    "timelag", [lambda pdf: 0, lambda pdf: 3], ids=["zero", "constant"]
)
def test_constant_feature_has_no_coefficient(spark, timelag):
    train_pdf = _simulate_periods().assign(timelag=timelag)
    fit = _fit(spark, train_pdf)
    beta, _ = brute_force.logistic_fit(train_pdf, FEATURES[1:])
    assert list(fit.model.coefficients.values()) == pytest.approx(
        [beta[0], None, *beta[1:]]
    )
    assert model_summary(spark, fit, 2000).first().df_residual == 1997


def test_collinear_feature_has_no_coefficient(spark):
    fit = _fit(
        spark, _simulate_periods().assign(lifetime_seq=lambda pdf: 2 * pdf.timelag + 1)
    )
    assert [
        term for term, value in fit.model.coefficients.items() if value is None
    ] == ["lifetime_seq"]


def test_complete_separation_gives_near_zero_deviance(spark):
    assert (
        _fit(
            spark,
            _simulate_periods(300).assign(churned=lambda pdf: 1 * (pdf.timelag > 2)),
        ).deviance
        < 1e-6
    )


def test_quasi_complete_separation_matches_deviance_of_non_separable_rows(spark):
    train_pdf = _simulate_periods().assign(
        churned=lambda pdf: pdf.churned * (pdf.timelag == 0)
    )
    overlap_pdf = train_pdf[train_pdf.timelag == 0]
    beta, _ = brute_force.logistic_fit(overlap_pdf, FEATURES[1:])
    assert _fit(spark, train_pdf).deviance == pytest.approx(
        brute_force.deviance(overlap_pdf, beta, FEATURES[1:]), rel=1e-8
    )


@pytest.mark.parametrize("label", [0, 1])
def test_fit_raises_on_single_class(spark, label):
    with pytest.raises(SingleClassError, match="one class"):
        _fit(spark, _simulate_periods(50).assign(churned=label))


def test_batched_segment_fits_match_individual_fits(spark):
    segments = {
        name: _simulate_periods(1500, seed=seed)
        for seed, name in enumerate(["a", "A", None])
    }
    segments |= {
        "few": _simulate_periods(60),
        "unpriced": _simulate_periods(5).assign(gross=np.nan),
    }
    df = spark.createDataFrame(
        pd.concat(pdf.assign(segment=name) for name, pdf in segments.items())
    )
    models_df = fit_per_segment(
        df.replace(np.nan, None), "segment", min_per_label=50, models_per_fit=2
    )
    by_segment = {row.segment: row for row in models_df.collect()}
    assert by_segment["unpriced"][1:] == (0, 0, *[None] * 5)
    assert by_segment["few"][1:] == (60, segments["few"].churned.sum(), *[None] * 5)
    for name in ("a", "A", None):
        beta, _ = brute_force.logistic_fit(segments[name])
        assert by_segment[name][3:] == pytest.approx(
            [brute_force.deviance(segments[name], beta), *beta], rel=1e-7
        )
