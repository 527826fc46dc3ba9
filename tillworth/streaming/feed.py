"""Streaming jobs that maintain tables from the sales log plus its change feed of new, corrected and re-sent lines.

The log is immutable: restarting a stream with a different log raises ``ChangedLogError``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworth.operators.feed import (
    AGGREGATION_COLUMNS,
    LATENESS_SCHEMA,
    update_lateness_stats,
)
from tillworth.operators.history import Purchases, filter_dated_lines
from tillworth.operators.lifetimes import churned_customers
from tillworth.plans.inputs import read_immutable_log
from tillworth.plans.refresh import IncrementalTotals
from tillworth.schemas import FEED
from tillworth.settings import DEFAULTS, Settings
from tillworth.sources.output import Output
from tillworth.sources.scratch import materialize
from tillworth.sources.stored import KeyedTable, StoredTable
from tillworth.sources.tables import stream_table
from tillworth.streaming.running import is_batch_committed, run_stream


def stream_feed_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly revenue from the change feed. A correction retracts the line it replaces."""
    out = Output(spark, output, resume=True)
    monthly_totals = IncrementalTotals(
        out, "monthly_totals", ["ymo"], read_immutable_log(out, source)
    )
    messages_df = stream_table(spark, source, FEED).select(
        "message_id", "line_id", *AGGREGATION_COLUMNS
    )
    run_stream(
        messages_df, lambda batch_df, _: monthly_totals.apply(batch_df), out, every
    )
    return monthly_totals.totals.read().select("ymo", "n_lines", "gross")


def stream_feed_lateness(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily counts of feed messages, restatements of logged lines, and messages backdated to closed months.

    Messages are deduplicated however late they are re-sent. Seen message IDs are stored in a table because Spark's
    streaming ``dropDuplicates`` would shuffle every copy of a heavily duplicated message to a single task.
    """
    out = Output(spark, output, resume=True)
    log_df = read_immutable_log(out, source)
    logged_lines = KeyedTable(spark, out.path("logged_lines"), ["line_id"])
    if not logged_lines.exists():
        logged_lines.replace(log_df.select("line_id"))
    feed_df = stream_table(spark, source, FEED).select(
        "message_id", "sent_at", "line_id", "dt_key"
    )
    seen_messages = KeyedTable(spark, out.path("seen_messages"), ["message_id"])
    seen_messages.create(feed_df.select("message_id").schema)
    daily_stats = StoredTable(spark, out.path("feed_lateness"))
    daily_stats.create(StructType.fromDDL(LATENESS_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = materialize(batch_df.distinct())
        new_df = materialize(
            messages_df.join(
                seen_messages.lookup(messages_df), "message_id", "left_anti"
            )
        )
        if not is_batch_committed(daily_stats, batch_id):
            daily_stats.replace(
                update_lateness_stats(
                    daily_stats.read(), new_df, logged_lines.lookup(new_df)
                ),
                batch=batch_id,
            )
        seen_messages.upsert(new_df.select("message_id"))

    run_stream(feed_df, process_batch, out, every)
    return daily_stats.read()


def stream_winback_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per customer who has churned in the log and purchases again in the feed.

    Late messages can move an alert's ``return_date`` earlier, but alerts are never retracted, so
    ``churn_after`` cannot change once the stream has started.
    """
    out = Output(spark, output, resume=True)
    log_df = read_immutable_log(out, source)
    churn_table = KeyedTable(spark, out.path("churned_customers"), ["cust_key"])
    if not churn_table.exists():
        all_churned_df = materialize(
            churned_customers(Purchases(log_df), settings.churn_after)
        )
        churn_table.replace(all_churned_df, churn_after=settings.churn_after)
    elif (
        stored_churn_after := churn_table.latest.notes["churn_after"]
    ) != settings.churn_after:
        raise FileExistsError(
            f"{out.folder} holds alerts for churn after {stored_churn_after} months; start a new folder."
        )
    alerts = KeyedTable(spark, out.path("winback_alerts"), ["cust_key"])
    alerts.create(
        churn_table.read()
        .selectExpr("cust_key", "last_date", "last_date AS return_date", "histvalue")
        .schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Deduplicate to one row per customer and day so that high-volume accounts do not skew the join.
        customer_days_df = materialize(batch_df.distinct())
        churned_df = churn_table.lookup(customer_days_df)
        reactivated_df = materialize(
            churned_df.join(customer_days_df, "cust_key")
            .filter("sale_date > last_date")
            .groupBy(*churned_df.columns)
            .agg(F.min("sale_date").alias("return_date"))
        )
        existing_df = alerts.lookup(reactivated_df).selectExpr(
            "cust_key", "return_date AS raised_for"
        )
        updates_df = reactivated_df.join(existing_df, "cust_key", "left").filter(
            "raised_for IS NULL OR return_date < raised_for"
        )
        alerts.upsert(updates_df.drop("raised_for"))

    sales_df = filter_dated_lines(
        stream_table(spark, source, FEED).filter("gross > 0")
    ).select("cust_key", "sale_date")
    run_stream(sales_df, process_batch, out, every)
    return alerts.read()
