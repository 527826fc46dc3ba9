"""Union and join helpers, including a large-table join and a skew-resistant lookup join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.operators.ranking import get_shuffle_partitions
from tillworth.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 << 20
_BYTES_PER_FIELD = 24


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_large(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the log. The row count per join key must be bounded.

    Without the hint, Spark would estimate their size from compressed files and could broadcast millions of rows.
    """
    return left.join(right.hint("merge"), on, how)


def attach_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, using null-safe equality.

    The lookup is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise the join is salted by
    ``spread_by``, a column that varies among rows with the same key. Each lookup row is replicated only for the
    salts that occur with its key, so rare keys are not inflated and hot keys are distributed across all tasks.
    """
    lookup = materialize(lookup.withColumnRenamed(key, "_key"))
    key_match = F.expr(f"{key} <=> _key")
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), key_match, "left").drop("_key")
    salted = rows.withColumn(
        "_salt",
        F.expr(f"pmod(xxhash64({spread_by}), {4 * get_shuffle_partitions(rows)})"),
    )
    replicated_lookup = (
        salted.selectExpr(key, "_salt AS _copy")
        .distinct()
        .join(lookup, key_match)
        .drop(key)
    )
    return salted.join(
        replicated_lookup, key_match & F.expr("_salt = _copy"), "left"
    ).drop("_key", "_salt", "_copy")


def _estimate_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *string_sizes])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
