"""Daily change data capture (CDC) for the totals per customer and period.

All days are computed in one batch rather than replayed sequentially. Messages are first deduplicated to one per line
and day, and their deltas aggregated to one per period and day. Both windows therefore hold at most one row per day,
so high-volume lines or accounts cannot skew them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.money import TOTAL_TYPE
from tillworth.operators.feed import AGGREGATION_COLUMNS, additive_totals
from tillworth.operators.history import PERIOD_KEY
from tillworth.sources.scratch import materialize


def compute_daily_changes(
    log_df: DataFrame, opening_totals: DataFrame, daily_messages: DataFrame
) -> DataFrame:
    """Return one change record per ``sent_day`` and period whose ``gross`` or ``num_sku`` changed that day.

    ``opening_totals`` holds the log's ``additive_totals`` per period, and ``daily_messages`` is the output of
    ``get_latest_messages`` per ``sent_day``. Each record has the ``action`` and the old and new values. Old values
    are null for inserts and new values are null for deletes. Changes that net to zero within a day produce no record.
    """
    deltas = materialize(_compute_daily_deltas(log_df, daily_messages))
    combined_df = deltas.unionByName(
        opening_totals.join(deltas, list(PERIOD_KEY), "left_semi"),
        allowMissingColumns=True,
    )

    def build_running_totals(prefix: str, frame_end: int) -> list[Column]:
        window = (
            Window.partitionBy(*PERIOD_KEY)
            .orderBy("sent_day")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        gross, n_lines, n_amounts = (
            F.sum(name).over(window) for name in ("gross", "n_lines", "n_amounts")
        )
        gross_or_null = F.when(n_amounts > 0, gross.cast(TOTAL_TYPE))
        return [
            gross_or_null.alias(f"{prefix}_gross"),
            F.when(n_lines > 0, n_lines).alias(f"{prefix}_num_sku"),
        ]

    totals_df = combined_df.select(
        "sent_day",
        *PERIOD_KEY,
        *build_running_totals("old", -1),
        *build_running_totals("new", 0),
    )
    changed_df = totals_df.filter(
        "sent_day IS NOT NULL AND NOT (old_gross <=> new_gross AND old_num_sku <=> new_num_sku)"
    )
    action_sql = "CASE WHEN old_num_sku IS NULL THEN 'insert' WHEN new_num_sku IS NULL THEN 'delete' ELSE 'update' END"
    value_columns = ("old_gross", "old_num_sku", "new_gross", "new_num_sku")
    return changed_df.selectExpr(
        "sent_day", *PERIOD_KEY, f"{action_sql} AS action", *value_columns
    )


def replay_changes(opening_totals: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply change records to the opening totals and return each period's ``gross`` and ``num_sku``.

    ``changes_df`` is the output of ``compute_daily_changes`` for all days up to a cutoff.
    """
    latest_values = (
        F.max_by(f"new_{name}", "sent_day").alias(name) for name in ("gross", "num_sku")
    )
    changed_df = (
        changes_df.groupBy(*PERIOD_KEY)
        .agg(*latest_values)
        .filter("num_sku IS NOT NULL")
    )
    unchanged_df = opening_totals.join(changes_df, list(PERIOD_KEY), "left_anti")
    return unchanged_df.selectExpr(
        *PERIOD_KEY, "gross", "n_lines AS num_sku"
    ).unionByName(changed_df)


def _compute_daily_deltas(log_df: DataFrame, daily_messages: DataFrame) -> DataFrame:
    """Compute deltas per day and period as new values minus the values they replace, ignoring stale messages."""
    # Lines from the log have a null sent_day and message_id, so they sort before their messages on both columns.
    base_lines = log_df.select("line_id", *AGGREGATION_COLUMNS).join(
        daily_messages, "line_id", "left_semi"
    )
    preceding_window = (
        Window.partitionBy("line_id")
        .orderBy("sent_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    updates_df = (
        daily_messages.unionByName(base_lines, allowMissingColumns=True)
        .withColumn(
            "replaced",
            F.max(F.struct("message_id", *AGGREGATION_COLUMNS)).over(preceding_window),
        )
        .filter("coalesce(message_id > replaced.message_id, sent_day IS NOT NULL)")
    )
    return additive_totals(
        ["sent_day", *PERIOD_KEY],
        updates_df,
        withdrawn=[updates_df.select("sent_day", "replaced.*")],
    )
