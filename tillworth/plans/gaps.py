"""Jobs that measure interpurchase gaps and identify customers who are overdue relative to their peers."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.gaps import (
    gap_bands,
    gap_statistics,
    find_overdue_customers,
    week_counts,
    week_spans,
    with_gaps,
)
from tillworth.plans.inputs import read_purchases
from tillworth.settings import DEFAULTS, Rules, Settings
from tillworth.sources.output import Output
from tillworth.sources.scratch import materialize


def compute_interpurchase_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weeks between each customer's consecutive periods, by week of year and by running week."""
    return with_gaps(read_purchases(spark, source).periods().drop("num_sku"))


def interpurchase_stats(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's interpurchase statistics by week of year, under the original rules."""
    return gap_statistics(
        read_purchases(spark, source).periods(), Rules.ORIGINAL, settings.default_gap_sd
    )


def compute_interpurchase_stats_corrected(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's interpurchase statistics in running weeks, which do not reset at year boundaries."""
    return gap_statistics(
        read_purchases(spark, source).periods(),
        Rules.CORRECTED,
        settings.default_gap_sd,
    )


def interpurchase_bands(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the expected gap and its bounds per purchase count under the original rules, and write the tables."""
    out = Output(spark, output)
    stats_df = out.write(
        "interpurchase_stats", interpurchase_stats(spark, source, settings)
    )
    output_tables = out.write_all(
        week_value_counts=week_counts(
            stats_df.selectExpr("lifetime", "currentperiod", "1 AS customers")
        ),
        interpurchase_bands=gap_bands(stats_df, settings.band_z),
    )
    return output_tables["interpurchase_bands"]


def compute_interpurchase_bands_corrected(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the expected gap and its bounds per purchase count, in running weeks."""
    return gap_bands(
        compute_interpurchase_stats_corrected(spark, source, settings), settings.band_z
    )


def overdue_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return repeat customers whose inactivity exceeds the upper gap bound for their purchase count."""
    stats_df = materialize(
        compute_interpurchase_stats_corrected(spark, source, settings).drop(
            "sdperiod", "mupurchase"
        )
    )
    return find_overdue_customers(stats_df, gap_bands(stats_df, settings.band_z))


def compute_week_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by weeks inactive and by lifetime, both measured using week of year."""
    return week_counts(week_spans(read_purchases(spark, source).lines))
