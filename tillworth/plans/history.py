"""Jobs that add calendar columns to the transaction log and build purchase histories for churn modelling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.operators.distributions import compute_histograms
from tillworth.operators.history import (
    get_latest_periods,
    summarise_months,
    build_raw_history,
    with_calendar,
)
from tillworth.operators.retention import build_monthly_panel
from tillworth.plans.inputs import read_purchases
from tillworth.settings import DEFAULTS, Grain, Settings
from tillworth.sources.output import Output
from tillworth.sources.scratch import materialize
from tillworth.sources.tables import read_log


def publish_calendar_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish transaction lines with calendar columns, with one partition per month and one for undated lines.

    The table is plain Parquet, so other tools can read it. Republishing to the same output overwrites only the
    monthly partitions present in the source.
    """
    lines_df = with_calendar(read_log(spark, source))
    partition_col = F.expr("coalesce(left(string(ymo), 7), 'undated')")
    return Output(spark, output, resume=True).publish_parts(
        "calendar_lines", lines_df, partition_col
    )


def build_period_index(spark: SparkSession, source: str) -> DataFrame:
    """Return the month index, to help detect missing or unexpected months that would shift tenure values."""
    return summarise_months(read_purchases(spark, source).periods(Grain.MONTH))


def purchase_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate lines by customer, month and week, add sequence, tenure and recency, and write the table."""
    return Output(spark, output).write(
        "purchase_history", read_purchases(spark, source).history()
    )


def purchase_history_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate lines by customer and month, and add sequence and tenure."""
    return read_purchases(spark, source).history(Grain.MONTH).drop("timelag")


def build_purchase_history_strict(spark: SparkSession, source: str) -> DataFrame:
    """Build the weekly history without dropping rows. Any null amount makes its period's total null."""
    return build_raw_history(read_log(spark, source)).drop("timelag")


def history_since_cutoff(
    spark: SparkSession, source: str, since: date = date(2017, 2, 2)
) -> DataFrame:
    """Return periods whose month starts on or after ``since``, with sequence and tenure from the full history."""
    return (
        read_purchases(spark, source)
        .history()
        .filter(f"ymo >= DATE '{since.isoformat()}'")
        .drop("timelag")
    )


def get_latest_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's latest purchase period and total period count."""
    return get_latest_periods(read_purchases(spark, source).periods())


def customer_month_panel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a gap-filled monthly panel of each customer's month-end state."""
    purchases = read_purchases(spark, source)
    return build_monthly_panel(
        purchases.numbered_periods(Grain.MONTH), purchases.months, settings.churn_after
    )


def compute_recency_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram of the months between each customer's consecutive purchase periods."""
    recency_df = materialize(read_purchases(spark, source).history().select("timelag"))
    return compute_histograms(recency_df, {"timelag": None}).drop("measure")
