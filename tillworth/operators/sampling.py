"""Deterministic exact-size sampling, independent of input order and partitioning.

Each row gets a seeded hash of its key, and the rows with the lowest hashes are selected. Unlike ``rand()``,
the hash is stable across task retries.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.sources.scratch import materialize

_BITS_PER_PASS = 10
_MAX_ROWS_TO_SORT = 10_000


def sampling_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the keys. Different salts give independent samples for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def sample_rows(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer. The keys must be unique."""
    hash_col = sampling_hash(keys, seed, "sample")
    if size <= _MAX_ROWS_TO_SORT:
        return df.orderBy(hash_col, *keys).limit(size)
    df = materialize(df)
    return df.filter(_build_sample_predicate(df, keys, hash_col, lambda rows: size))


def distinct_customers(log: DataFrame) -> DataFrame:
    """Return the distinct non-null customer keys in the log."""
    return log.select("cust_key").filter("cust_key IS NOT NULL").distinct()


def sample_customer_lines(log: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` customers and return all their lines, keeping each history complete.

    The sample reduces to a predicate on the key, so the log is filtered without a join or shuffle.
    """
    hash_col = sampling_hash(["cust_key"], seed, "sample")
    in_sample = _build_sample_predicate(
        materialize(distinct_customers(log)), ["cust_key"], hash_col, lambda rows: size
    )
    return log.filter(F.isnotnull("cust_key") & in_sample)


def training_size(fraction: float, rows: int) -> int:
    """Return ``fraction`` of ``rows``, rounded up. The fraction is read as an exact decimal, so 7% of 100 is 7."""
    return math.ceil(Fraction(str(fraction)) * rows)


def with_training_flag(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add ``is_train``, true on exactly ``fraction`` of the rows, rounded up. The keys must be unique.

    The result reads from a materialized table, so it is cheap to reuse.
    """
    df = materialize(df)
    is_train = _build_sample_predicate(
        df, keys, sampling_hash(keys, seed, "split"), partial(training_size, fraction)
    )
    return df.withColumn("is_train", is_train)


def with_customer_fold(df: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold`` that is the same for all rows of a customer."""
    return df.withColumn(
        "fold",
        (F.pmod(sampling_hash(["cust_key"], seed, "fold"), folds) + 1).cast("int"),
    )


def _build_sample_predicate(
    df: DataFrame, keys: Sequence[str], hash_col: Column, size_fn: Callable[[int], int]
) -> Column:
    """Build a predicate that matches the ``size_fn(row count)`` rows with the lowest hashes.

    Only the cutoff hash is needed, and it is found by radix selection. Each pass buckets the hashes by ten more
    leading bits and keeps the bucket containing the cutoff, until that bucket is small enough to sort. A trillion
    rows take three passes, and each pass shuffles only counts.
    """
    candidates = df.select(hash_col.alias("_ticket"), *keys)
    target_rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = F.shiftright("_ticket", shift)
        bucket_counts = sorted(candidates.groupBy(prefix).count().collect())
        if target_rank is None:
            n_rows = sum(count for _, count in bucket_counts)
            target_rank = size_fn(n_rows)
            if not 0 < target_rank < n_rows:
                return F.lit(target_rank > 0)
        for bucket, count in bucket_counts:
            if target_rank <= count:
                break
            target_rank -= count
        candidates = candidates.filter(prefix == bucket)
        if count <= _MAX_ROWS_TO_SORT:
            break
    cutoff = candidates.orderBy(*candidates.columns).offset(target_rank - 1).first()
    dtypes = dict(candidates.dtypes)
    cutoff_key = F.struct(
        *(F.lit(str(cutoff[key])).cast(dtypes[key]).alias(key) for key in keys)
    )
    return (hash_col < cutoff["_ticket"]) | (
        (hash_col == cutoff["_ticket"]) & (F.struct(*keys) <= cutoff_key)
    )
