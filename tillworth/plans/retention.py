"""Retention reports: cohorts, monthly customer flow, survival curves and churn threshold sensitivity."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators import retention
from tillworth.plans.inputs import read_purchases
from tillworth.plans.lifetimes import customer_lifetime_corrected
from tillworth.settings import DEFAULTS, Grain, Settings


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention and cumulative revenue for each monthly acquisition cohort."""
    purchases = read_purchases(spark, source)
    return retention.compute_cohort_retention(
        purchases.history(Grain.MONTH), purchases.months
    )


def compute_monthly_customer_flow(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    purchases = read_purchases(spark, source)
    return retention.customer_flow(
        purchases.history(Grain.MONTH), purchases.months, settings.churn_after
    )


def estimate_survival_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve, censoring active customers to avoid understating lifetimes."""
    return retention.compute_survival_curve(
        customer_lifetime_corrected(spark, source, settings)
    )


def compute_churn_window_sensitivity(
    spark: SparkSession, source: str, highest_limit: int = 24
) -> DataFrame:
    """Compute the churn count and reactivation rate for each churn threshold, starting at one month."""
    purchases = read_purchases(spark, source)
    return retention.churn_limit_sensitivity(
        purchases.numbered_periods(Grain.MONTH), purchases.today, highest_limit
    )


def compute_recency_chain_value(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute infinite-horizon customer value by recency, using a Markov chain of observed repurchase rates."""
    purchases = read_purchases(spark, source)
    monthly_periods = purchases.numbered_periods(Grain.MONTH)
    return retention.compute_markov_values(
        monthly_periods, purchases.today, settings.churn_after, settings.discount_rate
    )
