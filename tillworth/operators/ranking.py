"""Distributed row numbers and running totals over a whole table.

An unpartitioned window would move every row to a single task. Instead, rows are range-partitioned, each
partition is processed independently, and only the per-partition totals are accumulated across partitions.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.literals import array_literal
from tillworth.sources.scratch import materialize

# monotonically_increasing_id() stores the per-partition row index in this many low bits, below the partition ID.
_ROW_BITS = 33
_SAMPLES_PER_BUCKET = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition number if set."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. The result is deterministic only if ``order_by`` has no ties."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright(_place, {_ROW_BITS}))")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    index = F.get(array_literal(offsets, "bigint"), partition_id) + F.expr(
        f"_place % {1 << _ROW_BITS}"
    )
    return sorted_df.withColumn(output_col, index).drop("_place")


def with_preceding_weight(
    df: DataFrame, group_col: str, order_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_before``, the cumulative weight of the group's preceding rows, and the total ``group_weight``.

    ``group_col`` must not be null and ``order_col`` must be unique within each group. A large group spans
    multiple partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(group_col).orderBy("_slice")
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            group_col,
            "_slice",
            (F.sum("_weight").over(offset_window) - F.col("_weight")).alias("_start"),
            F.sum("_weight").over(Window.partitionBy(group_col)).alias("group_weight"),
        )
    )
    local_window = (
        Window.partitionBy(group_col, "_slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_through", F.sum(weight_col).over(local_window))
        .join(offsets, [group_col, "_slice"])
        .selectExpr(
            "* EXCEPT (_slice, _start, _through)",
            f"_start + _through - {weight_col} AS weight_before",
        )
    )


def with_quantile_bucket(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a quantile bucket index for a unique numeric column, with one similarly sized bucket per shuffle partition.

    The boundaries come from a sample whose size depends only on the number of buckets. They are constants in
    the query plan, so a retried task assigns each row to the same bucket as before.
    """
    n_buckets = max(get_shuffle_partitions(df), 2)
    fraction = _SAMPLES_PER_BUCKET * n_buckets / max(df.count(), 1)
    sample = df.select(input_col).sample(min(fraction, 1.0), seed=0)
    quantiles = sample.approxQuantile(
        input_col, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({-math.inf, *(quantiles or [0.0]), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, F.expr(f"int({output_col})"))
