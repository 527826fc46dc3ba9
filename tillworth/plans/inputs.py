"""Input loaders and derived datasets shared by most jobs."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.churn import DEFAULT_MODEL
from tillworth.operators.history import (
    Purchases,
    AggregatedPurchases,
    build_line_history,
)
from tillworth.operators.lifetimes import label_churn
from tillworth.operators.logistic import LogisticModel
from tillworth.operators.valuation import value_customers
from tillworth.schemas import LOG
from tillworth.settings import Grain, Rules, Settings
from tillworth.sources import files
from tillworth.sources.models import load_coefficients
from tillworth.sources.output import Output, fingerprint
from tillworth.sources.tables import (
    CATALOG_PREFIX,
    fingerprint_files,
    fingerprint_rows,
    read_log,
)


class ChangedLogError(ValueError):
    """Raised when the log has changed since the output tables were initialized."""


def read_immutable_log(out: Output, source: str) -> DataFrame:
    """Read the log for an incremental job, verifying that its rows match the first run on this output.

    The row comparison is skipped if the file names, sizes and modification times are unchanged.
    """
    spark = out.spark
    fingerprint_path = out.path("closed_log.json")
    log = read_log(spark, source)
    files_fingerprint = (
        None
        if str(source).startswith(CATALOG_PREFIX)
        else fingerprint(fingerprint_files(spark, source, LOG))
    )
    if not files.exists(spark, fingerprint_path):
        files.create_text(
            spark,
            fingerprint_path,
            json.dumps(
                {"files": files_fingerprint, "rows": fingerprint(fingerprint_rows(log))}
            ),
        )
        return log
    stored = json.loads(files.read_text(spark, fingerprint_path))
    if (
        files_fingerprint
        and files_fingerprint == stored["files"]
        or fingerprint(fingerprint_rows(log)) == stored["rows"]
    ):
        return log
    raise ChangedLogError(
        f"The log has changed since {out.folder} was begun; send changes through the feed, or start a new folder."
    )


def read_purchases(spark: SparkSession, source: str) -> Purchases:
    """Read the transaction lines that have a customer key and a valid date."""
    return Purchases(read_log(spark, source))


def read_aggregated_purchases(spark: SparkSession, source: str) -> AggregatedPurchases:
    """Like ``read_purchases``, but for jobs that reuse the period aggregates."""
    return AggregatedPurchases(read_log(spark, source))


def load_model(spark: SparkSession, path: str | None) -> LogisticModel:
    """Load the churn model from ``path``, or return the default model if no path is given."""
    return LogisticModel(load_coefficients(spark, path)) if path else DEFAULT_MODEL


def build_labelled_periods(
    purchases: Purchases,
    rules: Rules,
    settings: Settings,
    grain: Grain = Grain.MONTH_WEEK,
) -> DataFrame:
    """Build the purchase history with churn labels."""
    return label_churn(
        purchases.history(grain), purchases.today, rules, settings.churn_after
    )


def get_last_mature_month(purchases: Purchases, settings: Settings) -> int:
    """Return the index of the latest month whose churn window has fully elapsed."""
    return purchases.today - settings.churn_after - 1


def get_mature_periods(purchases: Purchases, settings: Settings) -> DataFrame:
    """Return periods with non-null ``gross`` through the last mature month, labelled by the corrected rules."""
    labelled = build_labelled_periods(purchases, Rules.CORRECTED, settings)
    return labelled.filter(
        f"gross IS NOT NULL AND j <= {get_last_mature_month(purchases, settings)}"
    )


def build_labelled_lines(
    purchases: Purchases, rules: Rules, settings: Settings
) -> DataFrame:
    """Build the line-level purchase history with churn labels."""
    return label_churn(
        build_line_history(purchases), purchases.today, rules, settings.churn_after
    )


def compute_corrected_customer_values(
    purchases: Purchases, model: LogisticModel, settings: Settings
) -> DataFrame:
    """Compute each customer's lifetime summary, final scores and future value using the corrected rules."""
    return value_customers(
        purchases.history(), model, purchases.today, Rules.CORRECTED, settings
    )
