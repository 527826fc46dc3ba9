"""Gaps between purchases, in weeks: per-customer statistics and expected ranges by purchase count.

The original rules use week of year, so gaps wrap at the year boundary and can be negative. The corrected
rules use running week numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.functions.calendar import running_week
from tillworth.operators.history import customer_window
from tillworth.operators.lifetimes import spend_aggregates
from tillworth.settings import Rules
from tillworth.sources.scratch import materialize


def with_gaps(periods: DataFrame) -> DataFrame:
    """Add the number of weeks since the customer's previous period, or null for their first period.

    ``lweek`` and ``diff`` use week of year; ``running_week`` and ``running_diff`` use running week numbers.
    """
    window = customer_window()
    lagged = periods.withColumn("running_week", running_week()).withColumns(
        {
            "lweek": F.lag("week").over(window),
            "_previous": F.lag("running_week").over(window),
        }
    )
    return lagged.selectExpr(
        *periods.columns,
        "lweek",
        "week - lweek AS diff",
        "running_week",
        "running_week - _previous AS running_diff",
    )


def gap_statistics(
    periods: DataFrame, rules: Rules, default_gap_sd: float
) -> DataFrame:
    """Compute each customer's lifetime and idle time in weeks, gap mean and standard deviation, and spend.

    ``muperiod`` is truncated to whole weeks and is 0 for customers with no gaps.
    """
    week_col, gap_col = (
        ("week", "diff")
        if rules is Rules.ORIGINAL
        else ("running_week", "running_diff")
    )
    customers = (
        with_gaps(periods)
        .groupBy("cust_key")
        .agg(
            F.expr(f"min({week_col}) AS firstdate"),
            F.expr(f"max({week_col}) AS lastdate"),
            F.expr(
                f"int(coalesce(sum({gap_col}) div nullif(count({gap_col}), 0), 0)) AS muperiod"
            ),
            F.coalesce(F.stddev_samp(gap_col), F.lit(float(default_gap_sd))).alias(
                "sdperiod"
            ),
            *spend_aggregates(),
        )
    )
    # The optimizer removes the period aggregation under a max, so this subquery is a scan without a shuffle.
    latest_week = periods.agg(
        F.max("week" if rules is Rules.ORIGINAL else running_week())
    ).scalar()
    return customers.withColumn(
        "currentperiod", latest_week - F.col("lastdate")
    ).selectExpr(
        "cust_key",
        "firstdate",
        "lastdate",
        "lastdate - firstdate + 1 AS lifetime",
        "currentperiod",
        "npurchases",
        "muperiod",
        "sdperiod",
        "mupurchase",
        "histvalue",
    )


def gap_bands(statistics: DataFrame, band_z: float) -> DataFrame:
    """Average repeat customers' mean gaps per purchase count, with bounds at ``band_z`` standard deviations.

    The lower bound is clamped to 0. A single-customer group has no standard deviation, so its bounds are null.
    Moments stay exact integers until the last step, so results are deterministic for customers on a boundary.
    """
    moments = (
        statistics.filter("npurchases > 1")
        .groupBy("npurchases")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("CAST(sum(muperiod) AS decimal(18,0)) AS total"),
            F.expr(
                "CAST(sum(bigint(muperiod) * muperiod) AS decimal(19,0)) AS squares"
            ),
        )
    )
    group_stats = moments.selectExpr(
        "npurchases",
        "customers",
        "double(total) / customers AS mu",
        "sqrt(try_divide(double(squares * customers - total * total) / customers, customers - 1)) AS sd",
    )
    lower = F.col("mu") - band_z * F.col("sd")
    return group_stats.withColumns(
        {
            "lwr": F.when(lower < 0, 0.0).otherwise(lower),
            "upr": F.col("mu") + band_z * F.col("sd"),
        }
    )


def find_overdue_customers(statistics: DataFrame, bands: DataFrame) -> DataFrame:
    """Return customers whose idle time exceeds the upper bound for their purchase count."""
    # Safe to broadcast: there is one band per purchase count, and a customer has at most 64 purchase periods a year.
    upper_bounds = F.broadcast(bands.select("npurchases", "upr"))
    overdue = statistics.join(upper_bounds, "npurchases").filter("currentperiod > upr")
    return overdue.select("cust_key", "npurchases", "currentperiod", "upr", "histvalue")


def week_spans(lines: DataFrame) -> DataFrame:
    """Count ``customers`` by lifetime and idle time, both based on week of year.

    Only each customer's minimum and maximum week are needed, so this skips the period aggregation and window.
    """
    spans = materialize(
        lines.groupBy("cust_key")
        .agg(F.expr("min(week) AS firstdate"), F.expr("max(week) AS lastdate"))
        .groupBy("firstdate", "lastdate")
        .agg(F.expr("count(*) AS customers"))
    )
    idle_weeks = spans.agg(F.max("lastdate")).scalar() - F.col("lastdate")
    return spans.select(
        F.expr("lastdate - firstdate + 1 AS lifetime"),
        idle_weeks.alias("currentperiod"),
        "customers",
    )


def week_counts(spans: DataFrame) -> DataFrame:
    """Sum ``customers`` by ``lifetime`` and, separately, by ``currentperiod``."""
    unpivoted = spans.unpivot(
        "customers", ["lifetime", "currentperiod"], "measure", "weeks"
    )
    return unpivoted.groupBy("measure", "weeks").agg(
        F.expr("sum(customers) AS customers")
    )
