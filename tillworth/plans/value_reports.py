"""Reports on the CLV estimated by a saved model under the corrected rules."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators import value_reports
from tillworth.operators.distributions import numeric_summary
from tillworth.operators.history import get_first_lines
from tillworth.operators.joins import join_large
from tillworth.operators.valuation import value_customers
from tillworth.plans.inputs import (
    build_labelled_periods,
    load_model,
    read_purchases,
    compute_corrected_customer_values,
)
from tillworth.schemas import SCENARIOS
from tillworth.settings import DEFAULTS, Rules, Settings
from tillworth.sources.scratch import materialize
from tillworth.sources.tables import read_table

SUMMARY_MEASURES = (
    "mupurchase",
    "histvalue",
    "lifetime",
    "remain_life",
    "alive_pr_rescale",
    "clv_hat",
)


def _values(
    spark: SparkSession, source: str, settings: Settings, model: str | None
) -> DataFrame:
    return compute_corrected_customer_values(
        read_purchases(spark, source), load_model(spark, model), settings
    )


def clv_summary(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Summarise each measure in the CLV table: min, max, exact quartiles, mean and missing count."""
    return numeric_summary(_values(spark, source, settings, model), SUMMARY_MEASURES)


def compute_clv_deciles(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compute CLV concentration by customer decile, from highest to lowest value."""
    return value_reports.value_deciles(_values(spark, source, settings, model))


def clv_scenarios(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compute total CLV under each planning scenario's discount rate, life extension and churn threshold."""
    scenarios = read_table(spark, source, SCENARIOS)
    return value_reports.scenario_totals(
        _values(spark, source, settings, model), scenarios, settings
    )


def compute_clv_by_acquisition(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compare retention and CLV by the order type and by the product line of the first purchase."""
    purchases = read_purchases(spark, source)
    values = compute_corrected_customer_values(
        purchases, load_model(spark, model), settings
    )
    return value_reports.value_by_first_purchase(
        values, get_first_lines(purchases, ["order_type", "product_desc"])
    )


def compare_clv_rules(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Reconcile CLV under the original and corrected rules before migrating reports."""
    purchases = read_purchases(spark, source)
    churn_model = load_model(spark, model)
    labelled = materialize(build_labelled_periods(purchases, Rules.ORIGINAL, settings))
    original, corrected = (
        value_customers(labelled, churn_model, purchases.today, rules, settings)
        for rules in Rules
    )
    return value_reports.compare_valuations(original, corrected)


def select_retention_targets(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
    size: int = 1000,
) -> DataFrame:
    """Return the active customers with the most future value at risk."""
    return value_reports.top_customers_by_value_at_risk(
        _values(spark, source, settings, model), size
    )


def backtest_clv(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
    horizon: int = 12,
) -> DataFrame:
    """Compare CLV estimated at a past cutoff month with the discounted revenue realized since."""
    purchases = read_purchases(spark, source)
    cutoff = purchases.today - horizon
    estimates = compute_corrected_customer_values(
        purchases.until(cutoff), load_model(spark, model), settings
    )
    realized = value_reports.realized_values(purchases, cutoff, settings.discount_rate)
    comparison = join_large(
        estimates.select("cust_key", "remain_life", "clv_hat"),
        realized,
        "cust_key",
        "left",
    )
    return comparison.fillna(0.0, "realized_value")


def arithmetic_clv_interval(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    resamples: int = 256,
) -> DataFrame:
    """Compute a bootstrap confidence interval for revenue per customer, by acquisition year."""
    return value_reports.bootstrap_mean_value(
        read_purchases(spark, source).lines, resamples, settings.seed
    )
