"""Shuffle helpers that derive the partition count from the row count.

Spark sizes post-shuffle partitions by compressed bytes. A narrow row compresses to about 20 bytes but needs hundreds
during a sort or aggregation, so one task can end up holding millions of rows. An explicit partition count is honored.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def fits_one_task(n_rows: int) -> bool:
    """Return whether the rows fit in a single task, in which case partitioning does not matter."""
    return n_rows <= ROWS_PER_TASK


def repartition_by_key(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition up to ``n_rows`` rows so that a window or join on the keys needs no further shuffle.

    Inputs that fit in one task are returned unchanged.
    """
    return (
        df
        if fits_one_task(n_rows)
        else df.repartition(_partition_count(df, n_rows), *keys)
    )


def repartition_by_range(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Range-partition up to ``n_rows`` rows by the keys."""
    if fits_one_task(n_rows):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(_partition_count(df, n_rows), *keys)


def filter_by_keys(
    rows: DataFrame, n_rows: int, keys_df: DataFrame, n_keys: int, how: str
) -> DataFrame:
    """Filter ``rows`` with a ``left_semi`` or ``left_anti`` join on all columns of ``keys_df``.

    A small key set is left for Spark to broadcast, which avoids shuffling ``rows``.
    """
    join_keys = keys_df.columns
    if not fits_one_task(n_keys):
        rows, keys_df = (
            repartition_by_key(df, n_rows + n_keys, *join_keys)
            for df in (rows, keys_df)
        )
    return rows.join(keys_df, join_keys, how)


def _partition_count(df: DataFrame, n_rows: int) -> int:
    return max(
        math.ceil(n_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
