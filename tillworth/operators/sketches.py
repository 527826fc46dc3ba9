"""Approximate aggregates for dashboards. Each task builds fixed-size sketches, and only those are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.operators.distributions import QUARTILES

_SKETCHES_PER_MERGE = 512


def active_customers(lines: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Return exact line counts and approximate distinct customers by month and order type, by each, and overall.

    Uses HyperLogLog++, whose estimate depends only on the set of customers and is unaffected by duplicates
    or row order.
    """
    grain = "CASE grouping_id() WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' WHEN 2 THEN 'type' ELSE 'all' END"
    counts = lines.cube("ymo", "order_type").agg(
        F.expr(f"{grain} AS grain"),
        F.expr("count(*) AS n_lines"),
        F.approx_count_distinct("cust_key", relative_error).alias("customers"),
    )
    return counts.select("grain", "ymo", "order_type", "n_lines", "customers")


def cart_quartiles(periods: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the exact count, minimum and maximum and the approximate quartiles of the period amounts per month."""
    percentiles = ", ".join(map(str, QUARTILES.values()))
    monthly = (
        periods.filter("gross IS NOT NULL")
        .groupBy("ymo")
        .agg(
            F.expr("count(*) AS n_periods"),
            F.expr("min(gross) AS min_gross"),
            F.expr("max(gross) AS max_gross"),
            F.expr(
                f"percentile_approx(double(gross), array({percentiles}), {math.ceil(1 / rank_error)}) AS cuts"
            ),
        )
    )
    return monthly.selectExpr(
        "* EXCEPT (cuts)", *(f"cuts[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    )


def find_frequent_skus(log: DataFrame, share: float = 0.005) -> DataFrame:
    """Find the SKUs on at least ``share`` of the lines with a non-null SKU, and estimate their line counts.

    The frequent-items sketch has an error of at most 3.5 * line count / sketch size, which here is under a tenth
    of ``share``. A reporting threshold of 90% of ``share`` therefore misses no frequent SKU.
    """
    threshold = 0.9 * share
    sketch_size = math.ceil(50 / share)
    top_k = math.ceil(1.25 / share)
    # Merge the sketches in two stages so that no single task receives one from every input partition.
    # The second stage groups by a constant because Spark cannot combine the sketches of an empty partition.
    return (
        log.filter("sku IS NOT NULL")
        .selectExpr("sku", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS splits")
        .groupBy("splits")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr(f"approx_top_k_accumulate(sku, {sketch_size}) AS sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(n_lines) AS total_lines"),
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            "total_lines",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (sku, est_lines)",
        )
        .filter(f"est_lines >= {threshold!r}D * total_lines")
        .select("sku", "total_lines", "est_lines")
    )
