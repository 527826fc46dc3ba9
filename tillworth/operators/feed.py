"""Apply the sales line change feed, in which each message carries the full state of one line.

The message with the highest ``message_id`` wins for each line. This is idempotent and order-independent, so
duplicate and out-of-order deliveries are safe.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.functions.calendar import date_from_key
from tillworth.functions.money import total
from tillworth.functions.shuffles import filter_by_keys
from tillworth.operators.history import filter_dated_lines
from tillworth.operators.joins import union_by_name
from tillworth.schemas import SALE_COLUMNS

# Line columns required to compute totals.
AGGREGATION_COLUMNS = ("cust_key", "dt_key", "gross")
LATENESS_SCHEMA = "sent_day date, messages bigint, restated bigint, undated bigint, backdated bigint, max_delay_days int"


def get_latest_messages(
    feed: DataFrame, columns: Sequence[str] = SALE_COLUMNS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest message for each ``line_id`` and ``per`` key. Map-side aggregation handles hot keys."""
    latest_values = (F.max_by(name, "message_id").alias(name) for name in columns)
    return feed.groupBy("line_id", *per).agg(
        *latest_values, F.max("message_id").alias("message_id")
    )


def filter_newer_messages(latest: DataFrame, current_state: DataFrame) -> DataFrame:
    """Return messages for new lines or newer than ``current_state``, joined with its remaining columns."""
    joined = latest.join(
        current_state.withColumnRenamed("message_id", "_known_id"), "line_id", "left"
    )
    return joined.filter("_known_id IS NULL OR message_id > _known_id").drop(
        "_known_id"
    )


def upsert_lines(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest messages into the log by ``line_id``.

    Both DataFrames are counted to size the join, so they should be materialised.
    """
    unchanged = filter_by_keys(
        log, log.count(), latest.select("line_id"), latest.count(), "left_anti"
    )
    return unchanged.unionByName(latest.select(log.columns))


def split_into_batches(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into ``n_batches`` equal-length ``sent_at`` ranges that cover every message."""
    start, end = feed.selectExpr("min(sent_at)", "max(sent_at)").first()
    if start is None:
        return []
    bounds = (
        f"sent_at < TIMESTAMP_NTZ '{start + (end - start) * n / n_batches}'"
        for n in range(1, n_batches)
    )
    return [
        feed.filter(f"NOT {lower} AND {upper}")
        for lower, upper in pairwise(["false", *bounds, "true"])
    ]


def additive_totals(
    keys: Sequence[str], added: DataFrame, withdrawn: Sequence[DataFrame] = ()
) -> DataFrame:
    """Compute net totals per key, ``added`` minus ``withdrawn``, over lines with a customer and a valid date.

    Alongside ``gross`` and ``n_lines``, ``n_amounts`` counts non-null amounts, so that merged totals can still
    distinguish a zero sum from a sum with no values.
    """
    signed_dfs = [(added, 1), *((lines, -1) for lines in withdrawn)]
    required_columns = [
        name for name in added.columns if name in (*AGGREGATION_COLUMNS, *keys)
    ]
    lines = union_by_name(
        *(
            df.selectExpr(*required_columns, f"{sign} AS sign")
            for df, sign in signed_dfs
        )
    )
    return (
        filter_dated_lines(lines)
        .groupBy(*keys)
        .agg(
            total("IF(sign > 0, gross, -gross)").alias("gross"),
            F.expr("sum(sign) AS n_lines"),
            F.expr("sum(IF(gross IS NULL, 0, sign)) AS n_amounts"),
        )
    )


def merge_totals(keys: Sequence[str], *totals: DataFrame) -> DataFrame:
    """Sum several ``additive_totals`` results. ``gross`` is null when no non-null amounts remain."""
    return (
        union_by_name(*totals)
        .groupBy(*keys)
        .agg(
            F.when(F.expr("sum(n_amounts) > 0"), total()).alias("gross"),
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("sum(n_amounts) AS n_amounts"),
        )
    )


def update_lateness_stats(
    stats: DataFrame, messages: DataFrame, log: DataFrame
) -> DataFrame:
    """Merge already deduplicated messages into daily statistics that follow ``LATENESS_SCHEMA``.

    A message is restated if its line is in the log, and backdated if its sale date precedes the month it was sent.
    """
    dated = messages.withColumns(
        {"sent_day": F.expr("date(sent_at)"), "sale_date": date_from_key()}
    )
    deltas = dated.selectExpr(
        "sent_day",
        "1 AS messages",
        "int(sale_date IS NULL) AS undated",
        "int(sale_date < trunc(sent_day, 'month')) AS backdated",
        "datediff(sent_day, sale_date) AS max_delay_days",
    )
    # Pre-aggregate so that a frequently restated line cannot skew the join. An inner join lets Spark broadcast
    # a small batch and avoid shuffling the log.
    line_counts = dated.groupBy("line_id", "sent_day").agg(
        F.expr("count(*) AS restated")
    )
    restated = log.select("line_id").join(line_counts, "line_id").drop("line_id")
    combined = stats.unionByName(deltas, allowMissingColumns=True).unionByName(
        restated, allowMissingColumns=True
    )
    count_columns = ("messages", "restated", "undated", "backdated")
    counts = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    return combined.groupBy("sent_day").agg(
        *counts, F.expr("max(max_delay_days) AS max_delay_days")
    )
