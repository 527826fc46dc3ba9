"""Challenger models for the rule-based churn definition and the discounting formula."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.functions.literals import literal_table
from tillworth.operators.forecasts import (
    REGULAR_MONTHS,
    churn_metrics,
    forecast_churn,
    forecast_spend,
    spend_metrics,
)
from tillworth.operators.hazard import (
    HORIZON_WEEKS,
    fit_hazard,
    build_purchase_intervals,
    predict_return_probabilities,
)
from tillworth.operators.latent import (
    OPENING_WEEKS,
    compare_with_actuals,
    fit_latent_model,
    predict_customer_values,
    summarise_customer_purchases,
)
from tillworth.plans.inputs import read_purchases, read_aggregated_purchases
from tillworth.settings import DEFAULTS, Grain, Settings
from tillworth.sources.models import save_coefficients
from tillworth.sources.output import Output


def churn_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast churn for active customers from point-in-time features, and evaluate against later outcomes."""
    out = Output(spark, output)
    purchases = read_aggregated_purchases(spark, source)
    forecast_df, model = forecast_churn(
        purchases.numbered_periods(Grain.MONTH), purchases.today, settings.churn_after
    )
    save_coefficients(spark, out.path("forecast_model.json"), model.coefficients)
    return out.write_all(forecast=forecast_df, test_metrics=churn_metrics(forecast_df))[
        "forecast"
    ]


def future_spend_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: int = 12,
    regular_months: int = REGULAR_MONTHS,
) -> DataFrame:
    """Forecast customer spend over ``horizon`` months from point-in-time features, and evaluate against actuals."""
    out = Output(spark, output)
    purchases = read_aggregated_purchases(spark, source)
    forecast_df, model = forecast_spend(
        purchases.numbered_periods(Grain.MONTH),
        purchases.today,
        horizon,
        regular_months,
    )
    save_coefficients(spark, out.path("forecast_model.json"), model.coefficients)
    return out.write_all(forecast=forecast_df, test_metrics=spend_metrics(forecast_df))[
        "forecast"
    ]


def probabilistic_clv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    horizon: int = 12,
    opening_weeks: int = OPENING_WEEKS,
) -> DataFrame:
    """Estimate each customer's alive probability and expected value from latent rates, without churn labels."""
    out = Output(spark, output)
    customer_summary_df = summarise_customer_purchases(
        read_purchases(spark, source).lines, opening_weeks
    )
    model = fit_latent_model(customer_summary_df)
    save_coefficients(
        spark,
        out.path("latent_model.json"),
        model.parameters(),
        at_limit=model.at_limit,
    )
    return out.write(
        "customer_values",
        predict_customer_values(
            customer_summary_df, model, horizon, settings.discount_rate
        ),
    )


def probabilistic_clv_backtest(
    spark: SparkSession,
    source: str,
    horizon: int = 12,
    opening_weeks: int = OPENING_WEEKS,
) -> DataFrame:
    """Fit the latent model as of ``horizon`` months ago, and compare its predictions with actuals."""
    purchases = read_purchases(spark, source)
    cutoff = purchases.today - horizon
    customer_summary_df = summarise_customer_purchases(
        purchases.until(cutoff).lines, opening_weeks
    )
    predictions_df = predict_customer_values(
        customer_summary_df,
        fit_latent_model(customer_summary_df),
        horizon,
        discount_rate=0.0,
    )
    return compare_with_actuals(predictions_df, purchases.lines_after(cutoff))


def fit_repurchase_hazard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Fit a hazard model on completed and right-censored intervals, and predict each customer's return probability.

    The coefficients and convergence flag are saved to ``hazard_model.json``. ``baseline_hazard`` holds the
    cumulative hazard with all features set to 0, at each observed purchase interval length.
    """
    out = Output(spark, output)
    intervals_df = build_purchase_intervals(read_aggregated_purchases(spark, source))
    model = fit_hazard(intervals_df)
    save_coefficients(
        spark,
        out.path("hazard_model.json"),
        model.coefficients,
        converged=model.converged,
    )
    baseline_df = literal_table(
        spark, model.baseline(), "weeks int, n_ended bigint, cumulative_hazard double"
    )
    probabilities_df = predict_return_probabilities(intervals_df, model, horizon_weeks)
    return out.write_all(baseline_hazard=baseline_df, return_chances=probabilities_df)[
        "return_chances"
    ]
