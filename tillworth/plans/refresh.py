"""Incremental refresh of stored tables from the change feed of new, late-arriving and corrected lines.

Each job initializes its table from the log on the first run. Reruns on the same output apply only new feed
messages, so the jobs are idempotent. The log itself is immutable: all later changes must come through the feed,
and a run that detects a modified log raises ``ChangedLogError``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.operators.feed import (
    AGGREGATION_COLUMNS,
    merge_totals,
    additive_totals,
    upsert_lines,
    split_into_batches,
    get_latest_messages,
    filter_newer_messages,
)
from tillworth.operators.history import PERIOD_KEY, Purchases
from tillworth.operators.valuation import VALUE_COLUMNS, value_changes
from tillworth.plans.inputs import (
    load_model,
    read_immutable_log,
    compute_corrected_customer_values,
)
from tillworth.schemas import FEED
from tillworth.settings import DEFAULTS, Settings
from tillworth.sources.output import Output, fingerprint, run_concurrently
from tillworth.sources.scratch import materialize, scratch_scope
from tillworth.sources.stored import KeyedTable
from tillworth.sources.tables import fingerprint_rows, read_table


def upsert_feed_batch(lines_table: KeyedTable, batch: DataFrame) -> None:
    """Upsert a batch of feed messages into the stored log, skipping any that are not newer than the stored line."""
    with scratch_scope():
        latest = materialize(get_latest_messages(batch))
        updates = filter_newer_messages(
            latest, lines_table.lookup(latest).select("line_id", "message_id", "origin")
        )
        lines_table.upsert(
            updates.withColumn(
                "origin",
                F.expr("IF(origin IN ('log', 'updated'), 'updated', 'inserted')"),
            )
        )


def merge_line_feed(
    spark: SparkSession, source: str, output: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Upsert the feed into a stored copy of the log, committing one batch at a time."""
    out = Output(spark, output, resume=True)
    log = read_immutable_log(out, source)
    lines_table = KeyedTable(spark, out.path("sales_lines"), ["line_id"])
    if not lines_table.exists():
        lines_table.replace(
            log.selectExpr("*", "bigint(NULL) AS message_id", "'log' AS origin")
        )
    for batch in split_into_batches(read_table(spark, source, FEED), n_deliveries):
        upsert_feed_batch(lines_table, batch)
    return lines_table.read()


class IncrementalTotals:
    """Incrementally maintained totals over the lines that have a customer key and a valid date.

    Each feed batch is first upserted into a narrow copy of the log, keyed by line ID. The totals record the last
    version of that copy they processed. For each line changed since then, the old values are retracted and the new
    ones added. If a run fails between the two steps, the next batch applies the outstanding changes.
    """

    def __init__(self, out: Output, name: str, keys: Sequence[str], log: DataFrame):
        self.keys = keys
        self.totals = KeyedTable(out.spark, out.path(name), keys)
        self.lines = KeyedTable(out.spark, out.path(f"{name}_lines"), ["line_id"])
        if not self.lines.exists():
            self.lines.replace(
                log.selectExpr(
                    "line_id", *AGGREGATION_COLUMNS, "bigint(NULL) AS message_id"
                )
            )
        if not self.totals.exists():
            self.totals.replace(
                materialize(additive_totals(keys, self.lines.read())), lines_version=1
            )

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of feed messages to the stored lines and totals."""
        with scratch_scope():
            latest = materialize(get_latest_messages(batch, AGGREGATION_COLUMNS))
            self.lines.upsert(
                filter_newer_messages(
                    latest, self.lines.lookup(latest).select("line_id", "message_id")
                )
            )
            self._catch_up()

    def _catch_up(self) -> None:
        applied_version = self.totals.latest.notes["lines_version"]
        if applied_version == self.lines.latest.version:
            return
        changed_lines = self.lines.written_since(applied_version)
        deltas = materialize(
            additive_totals(
                self.keys,
                changed_lines,
                withdrawn=[self.lines.lookup(changed_lines, applied_version)],
            )
        )
        updated_totals = merge_totals(self.keys, self.totals.lookup(deltas), deltas)
        self.totals.upsert(
            updated_totals.selectExpr("*", "n_lines = 0 AS emptied"),
            delete_flag="emptied",
            lines_version=self.lines.latest.version,
        )


def refresh_period_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the feed's inserts and updates to the stored totals per customer and period."""
    out = Output(spark, output, resume=True)
    period_totals = IncrementalTotals(
        out, "period_totals", PERIOD_KEY, read_immutable_log(out, source)
    )
    period_totals.apply(read_table(spark, source, FEED))
    return period_totals.totals.read().selectExpr(
        *PERIOD_KEY, "gross", "n_lines AS num_sku"
    )


def clv_refresh_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Recompute all customer values with the feed applied, merge them into the stored table, and report the changes.

    The feed affects month indices, the score range and the mean lifetime, so values can change even for customers
    with no messages. The report compares the new values with a baseline computed from the log alone. It is stored
    as ``value_changes`` before the merge, which is a single commit, and an identical rerun returns it unchanged.
    If the model or settings change, both the baseline and the new values are recomputed.
    """
    out = Output(spark, output, resume=True)
    saved_model = load_model(spark, model)
    log = read_immutable_log(out, source)
    feed = read_table(spark, source, FEED)
    table = KeyedTable(spark, out.path("customer_values"), ["cust_key"])
    config_fingerprint = fingerprint((saved_model, settings))

    def compute_values(lines: DataFrame) -> DataFrame:
        return compute_corrected_customer_values(
            Purchases(lines), saved_model, settings
        ).select(*VALUE_COLUMNS)

    def get_or_create_baseline() -> DataFrame:
        if not table.exists():
            table.replace(compute_values(log), first_method=config_fingerprint)
        return (
            table.read(version=1)
            if table.latest.notes["first_method"] == config_fingerprint
            else compute_values(log)
        )

    def compute_refreshed_values() -> DataFrame:
        latest = materialize(get_latest_messages(feed, AGGREGATION_COLUMNS))
        return compute_values(
            upsert_lines(log.select("line_id", *AGGREGATION_COLUMNS), latest)
        )

    def build_change_report() -> DataFrame:
        return value_changes(
            *run_concurrently(spark, get_or_create_baseline, compute_refreshed_values)
        )

    report = out.stage(
        "value_changes",
        (fingerprint_rows(feed), config_fingerprint),
        build_change_report,
    )
    pending_changes = value_changes(
        table.read(), report.filter("action <> 'delete'").select(*VALUE_COLUMNS)
    ).filter("differs")
    table.upsert(
        pending_changes.selectExpr(*VALUE_COLUMNS, "action = 'delete' AS gone"),
        delete_flag="gone",
    )
    return report.selectExpr("cust_key", "action", "old_clv", "clv_hat AS new_clv")
