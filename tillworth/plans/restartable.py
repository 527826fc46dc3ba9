"""Restartable pipeline from raw export files to a published customer value table."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.churn import score, with_alive_probability
from tillworth.operators.exports import (
    get_valid_records,
    parse_and_materialise,
    get_rejected_lines,
)
from tillworth.operators.history import Purchases
from tillworth.operators.valuation import VALUE_COLUMNS, value_customers
from tillworth.plans.exports import fingerprint_exports, resolve_export_folder
from tillworth.plans.inputs import load_model
from tillworth.settings import DEFAULTS, Rules, Settings
from tillworth.sources.export_files import number_lines, scan_exports
from tillworth.sources.output import Output


def clv_run_from_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Ingest the exports, compute customer values with a saved model, and publish the value table.

    Each stage is committed atomically. A rerun on the same output reuses completed stages unless the exports,
    model or settings they depend on have changed.
    """
    out = Output(spark, output, resume=True)
    saved_model = load_model(spark, model)
    exports_fingerprint = fingerprint_exports(spark, source)
    scoring_inputs = (exports_fingerprint, saved_model, settings)

    @cache
    def get_parsed_exports() -> DataFrame:
        return parse_and_materialise(
            number_lines(scan_exports(spark, resolve_export_folder(spark, source)))
        )

    def compute_values() -> DataFrame:
        current_month = scores.selectExpr("coalesce(max(j), 0)").first()[0]
        return value_customers(
            scores, saved_model, current_month, Rules.CORRECTED, settings
        ).select(*VALUE_COLUMNS)

    out.stage(
        "quarantine",
        exports_fingerprint,
        lambda: get_rejected_lines(get_parsed_exports()),
    )
    lines = out.stage(
        "sales_lines",
        exports_fingerprint,
        lambda: get_valid_records(get_parsed_exports()),
    )
    history = out.stage(
        "purchase_history", exports_fingerprint, lambda: Purchases(lines).history()
    )
    scores = out.stage(
        "scored_periods",
        scoring_inputs,
        lambda: with_alive_probability(
            score(history, saved_model, settings.score_threshold)
        ),
    )
    return out.stage("customer_values", scoring_inputs, compute_values)
