"""A published history of feed changes, from which the totals as of any earlier day can be reproduced."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.operators.changes import compute_daily_changes, replay_changes
from tillworth.operators.feed import (
    AGGREGATION_COLUMNS,
    additive_totals,
    get_latest_messages,
)
from tillworth.operators.history import PERIOD_KEY
from tillworth.plans.inputs import read_immutable_log
from tillworth.schemas import FEED
from tillworth.sources.output import Output
from tillworth.sources.scratch import materialize, scratch_scope
from tillworth.sources.stored import StoredTable
from tillworth.sources.tables import ROW_CHECKSUM, read_table


class ChangeHistory:
    """Manages a folder's ``opening_totals`` (from the log alone) and ``period_changes`` (partitioned by day).

    A checksum of each day's messages is stored in the metadata of the commit that publishes that day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.opening = StoredTable(spark, f"{folder}/opening_totals")
        self.changes = StoredTable(spark, f"{folder}/period_changes")

    def publish(self, log: DataFrame, feed: DataFrame) -> None:
        """Write every day from the earliest one whose checksum differs from the stored one, in a single commit."""
        if not self.opening.exists():
            self.opening.replace(additive_totals(PERIOD_KEY, log))
        with scratch_scope():
            messages = feed.withColumn("sent_day", F.expr("date(sent_at)"))
            daily = materialize(
                get_latest_messages(messages, AGGREGATION_COLUMNS, per=["sent_day"])
            )
            checksums = {
                str(day): str(checksum)
                for day, checksum in daily.groupBy("sent_day")
                .agg(F.expr(ROW_CHECKSUM))
                .collect()
            }
            changed_days = [
                day
                for day, _ in checksums.items()
                ^ self.changes.latest.notes.get("days", {}).items()
            ]
            if changed_days or not self.changes.exists():
                start_day = min(changed_days, default="")
                day = F.col("sent_day").cast("string")
                stale_partitions = {
                    partition
                    for partition in self.changes.latest.parts
                    if partition >= start_day
                }
                rows = materialize(
                    compute_daily_changes(log, self.opening.read(), daily).filter(
                        day >= start_day
                    )
                )
                self.changes.put_each(
                    day, rows, withdraw=stale_partitions, days=checksums
                )

    def totals_as_of(self, day: date) -> DataFrame:
        """Return the totals per customer and period after replaying all changes up to and including ``day``."""
        return replay_changes(
            self.opening.read(), self.changes.read().filter(F.col("sent_day") <= day)
        )


def period_change_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Publish the feed's daily changes to the period totals, so that earlier totals can be reproduced.

    A rerun on the same output writes only new days or, after late-arriving messages, every day from the earliest
    changed one. Raises ``ChangedLogError`` if the log has changed. If ``as_of`` is given, also writes the totals
    as of the end of that day to ``reported_totals``.
    """
    day = as_of and date.fromisoformat(as_of)
    out = Output(spark, output, resume=True)
    history = ChangeHistory(spark, out.folder)
    history.publish(read_immutable_log(out, source), read_table(spark, source, FEED))
    if day:
        out.stage(
            "reported_totals",
            (day, history.changes.latest.version),
            lambda: history.totals_as_of(day),
        )
    return history.changes.read()
