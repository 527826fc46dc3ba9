"""Customer lifetimes and churn labels under the original and corrected rules."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.lifetimes import audit_original_rules, customer_lifetimes
from tillworth.plans.inputs import (
    build_labelled_lines,
    build_labelled_periods,
    read_purchases,
)
from tillworth.settings import DEFAULTS, Grain, Rules, Settings


def _compute_lifetimes(
    spark: SparkSession, source: str, rules: Rules, grain: Grain, settings: Settings
) -> DataFrame:
    purchases = read_purchases(spark, source)
    return customer_lifetimes(
        purchases.numbered_periods(grain), purchases.today, rules, settings.churn_after
    )


def customer_lifetime(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each customer's lifetime, purchases and spend, and flag churn by the original rule."""
    return _compute_lifetimes(spark, source, Rules.ORIGINAL, Grain.MONTH_WEEK, settings)


def customer_lifetime_corrected(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each customer's lifetime, purchases and spend, and flag inactivity beyond the churn threshold."""
    return _compute_lifetimes(
        spark, source, Rules.CORRECTED, Grain.MONTH_WEEK, settings
    )


def compute_customer_lifetime_months(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each customer's lifetime and number of active months, with the original churn flag."""
    return _compute_lifetimes(
        spark, source, Rules.ORIGINAL, Grain.MONTH, settings
    ).drop("mupurchase", "histvalue")


def churn_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the churn model's training table, labelled by the original rule."""
    labelled = build_labelled_periods(
        read_purchases(spark, source), Rules.ORIGINAL, settings
    )
    return labelled.drop("num_sku", "customer_entry")


def churn_labels_corrected(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the churn model's training table, labelled on each churned customer's last active month."""
    labelled = build_labelled_periods(
        read_purchases(spark, source), Rules.CORRECTED, settings
    )
    return labelled.drop("num_sku", "customer_entry")


def build_line_churn_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the line-level churn model's training table, labelled by the original rule."""
    return build_labelled_lines(
        read_purchases(spark, source), Rules.ORIGINAL, settings
    ).drop("customer_entry")


def audit_churn_rules(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the errors made by the original churn rules for each monthly cohort."""
    purchases = read_purchases(spark, source)
    return audit_original_rules(
        purchases.history(), purchases.today, settings.churn_after
    )
