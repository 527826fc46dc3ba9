"""Churn and spend forecasts, trained on data up to a cutoff month and backtested on the months after it.

Both fit a monthly purchase probability on every customer-month before the cutoff and extrapolate it over the
horizon, so they need two months of history rather than two horizons. No data after the cutoff leaks into a model
or a feature.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.functions.money import total_or_zero
from tillworth.operators.evaluation import compute_ranking_metrics
from tillworth.operators.history import ShortLogError
from tillworth.operators.joins import join_large
from tillworth.operators.logistic import (
    INTERCEPT,
    LogisticModel,
    SingleClassError,
    fit_logistic_models,
)
from tillworth.sources.scratch import materialize

RECENT_MONTHS = 12
REGULAR_MONTHS = 6

FEATURES = {
    "log_idle_months": "log1p(idle_months)",
    "log_active_months": "ln(active_months)",
    "log_tenure": "ln(tenure)",
    "missed_purchases": "idle_months * (active_months - 1) / (tenure - idle_months)",
    "log_recent_lines": "log1p(recent_lines)",
}
# Churn extrapolates far beyond the idle times in a short log, where a second inactivity feature gets the wrong sign.
PROJECTED_FEATURES = [name for name in FEATURES if name != "log_idle_months"]


def build_month_end_snapshots(
    monthly: DataFrame, cutoff: int, horizon: int
) -> DataFrame:
    """Build a snapshot of each customer at every month end (``as_of``) from their first purchase to the cutoff.

    ``months_seen`` counts the next ``horizon`` months up to the cutoff, and ``months_bought`` those with a purchase.
    """

    def over(start: str, end: str) -> str:
        return f"OVER (PARTITION BY cust_key ORDER BY as_of ROWS BETWEEN {start} AND {end})"

    to_date = over("UNBOUNDED PRECEDING", "CURRENT ROW")
    recent = over(f"{RECENT_MONTHS - 1} PRECEDING", "CURRENT ROW")
    return (
        monthly.filter(f"j <= {cutoff}")
        .selectExpr(
            "*",
            f"lead(j, 1, {cutoff + 1}) OVER (PARTITION BY cust_key ORDER BY j) AS next_j",
        )
        .selectExpr("*", "explode(sequence(j, next_j - 1)) AS as_of")
        .selectExpr(
            "cust_key",
            "as_of",
            "as_of - j AS idle_months",
            f"count(*) {to_date} AS tenure",
            f"count_if(j = as_of) {to_date} AS active_months",
            f"sum(IF(j = as_of, num_sku, 0)) {recent} AS recent_lines",
            f"least({cutoff} - as_of, {horizon}) AS months_seen",
            f"count_if(j = as_of) {over('1 FOLLOWING', f'{horizon} FOLLOWING')} AS months_bought",
        )
    )


def forecast_churn(
    monthly: DataFrame, current_month: int, churn_after: int
) -> tuple[DataFrame, LogisticModel]:
    """Forecast the churn probability of each customer who is active at the cutoff.

    The cutoff is the latest month whose churn label is known at ``current_month``. The model predicts a purchase
    next month. The forecast multiplies the no-purchase probabilities of successive months as inactivity grows.
    """
    cutoff = current_month - churn_after - 1
    snapshots = materialize(
        build_month_end_snapshots(monthly, cutoff, 1).filter(
            f"idle_months <= {2 * churn_after}"
        )
    )
    model = _fit_purchase_model(snapshots, PROJECTED_FEATURES)
    projected = (
        snapshots.filter(f"as_of = {cutoff} AND idle_months <= {churn_after}")
        .selectExpr("*", f"explode(sequence(0, {churn_after})) AS passed")
        .withColumns(
            {name: F.col(name) + F.col("passed") for name in ("idle_months", "tenure")}
        )
    )
    p_churn = F.product(1 - model.probability()).alias("yhat")
    forecast = (
        _with_features(projected)
        .groupBy("cust_key")
        .agg(F.min("idle_months").alias("idle_months"), p_churn)
    )
    labels = monthly.groupBy("cust_key").agg(
        F.expr(f"int(max(j) <= {cutoff}) AS churned")
    )
    return (
        join_large(forecast, labels, "cust_key").select(
            "cust_key", "idle_months", "churned", "yhat"
        ),
        model,
    )


def churn_metrics(forecast: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for a churn forecast and two baselines.

    The baselines are ranking by idle months, which gives no probability, and a constant equal to the churn rate.
    """
    churn_rate = forecast.agg(F.avg("churned")).scalar()
    predictions = forecast.withColumn("rate", churn_rate).selectExpr(
        "churned",
        """stack(3, 'model', yhat, yhat, 'idle_months', double(idle_months), double(NULL), 'constant', 0D, rate)
           AS (predictor, score, yhat)""",
    )
    mse = predictions.groupBy("predictor").agg(
        F.expr("avg(pow(yhat - churned, 2)) AS mean_squared_error")
    )
    auc = compute_ranking_metrics(predictions, "array(predictor)").selectExpr(
        "scope AS predictor", "n_rows", "auc"
    )
    return auc.join(mse, "predictor")


def forecast_spend(
    monthly: DataFrame,
    current_month: int,
    horizon: int,
    regular_months: int = REGULAR_MONTHS,
) -> tuple[DataFrame, LogisticModel]:
    """Forecast each customer's spend over the last ``horizon`` months using only earlier data.

    The model predicts the mean share of future months with a purchase. Most comparable customers fall below that mean,
    so the forecast uses the median, which minimises absolute error. Predicted spend is that share times the horizon
    times the customer's typical monthly spend. Amounts are excluded from the fit, so outlier accounts cannot bias it.

    Typical monthly spend is the mean over active months. With at least ``regular_months`` recent non-null amounts, it
    is their trimmed mean, excluding the highest and lowest, which tracks account growth and ignores a single spike.

    A history shorter than the horizon does not show the full attrition over it. As a heuristic, the purchase odds are
    then scaled by the square root of the fraction of the horizon covered. This barely affects regular customers.
    """
    cutoff = current_month - horizon
    snapshots = materialize(build_month_end_snapshots(monthly, cutoff, horizon))
    model = _fit_purchase_model(snapshots, list(FEATURES))
    recent_gross = (
        f"IF(j BETWEEN {cutoff - RECENT_MONTHS + 1} AND {cutoff}, gross, NULL)"
    )
    trimmed_mean = (
        "double(sum(recent) - max(recent) - min(recent)) / (count(recent) - 2)"
    )
    lifetime_mean = f"avg(IF(j <= {cutoff}, double(gross), NULL))"
    spend = (
        monthly.selectExpr("*", f"{recent_gross} AS recent")
        .groupBy("cust_key")
        .agg(
            F.expr(
                f"IF(count(recent) >= {max(regular_months, 3)}, {trimmed_mean}, {lifetime_mean}) AS usual_month"
            ),
            total_or_zero("recent").alias("past_spend"),
            total_or_zero(f"IF(j > {cutoff}, gross, NULL)").alias("actual_spend"),
        )
    )
    current = _with_features(snapshots.filter(f"as_of = {cutoff}"))
    shrinkage = math.sqrt(cutoff / horizon) if 0 < cutoff < horizon else 1.0
    # Median of a Beta(odds, 1) distribution, whose mean equals the model's probability.
    median_share = F.pow(F.lit(0.5), F.exp(-model.log_odds()) / shrinkage)
    predicted = (median_share * F.expr(f"{horizon} * greatest(usual_month, 0)")).alias(
        "predicted_spend"
    )
    return (
        join_large(current, spend, "cust_key").select(
            "cust_key", "past_spend", "actual_spend", predicted
        ),
        model,
    )


def spend_metrics(forecast: DataFrame) -> DataFrame:
    """Compute error metrics for a spend forecast and for a naive baseline that repeats the past year."""
    predictions = forecast.selectExpr(
        "double(actual_spend) AS actual",
        "stack(2, 'model', predicted_spend, 'past_spend', double(past_spend)) AS (predictor, guess)",
    )
    return predictions.groupBy("predictor").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(abs(guess - actual)) AS mean_absolute_error"),
        F.expr("sqrt(avg(pow(guess - actual, 2))) AS root_mean_squared_error"),
        F.expr("try_divide(sum(guess), sum(actual)) AS share_of_actual_total"),
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def _fit_purchase_model(snapshots: DataFrame, features: Sequence[str]) -> LogisticModel:
    """Fit the monthly purchase probability. With no customers, the model has only a null intercept."""
    grouped = _with_features(snapshots.filter("months_seen > 0")).groupBy(*features)
    training_df = grouped.agg(
        F.expr("sum(months_seen) AS trials"), F.expr("sum(months_bought) AS positives")
    )
    try:
        return fit_logistic_models(
            materialize(training_df).selectExpr("*", "0 AS model"), features, 1
        )[0].model
    except SingleClassError as error:
        if error.n_rows:
            # Single class (everyone bought every month, or nobody bought twice): use the Laplace-smoothed base rate.
            return LogisticModel(
                {
                    INTERCEPT: math.log(
                        (error.positives + 1) / (error.n_rows - error.positives + 1)
                    )
                }
            )
        if snapshots.isEmpty():
            return LogisticModel({INTERCEPT: None})
        raise ShortLogError(
            "Cannot learn a forecast: the log needs two months before the cutoff."
        ) from None
