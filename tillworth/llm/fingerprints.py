"""Bottom-k sketches of word shingles (Broder 1997; Cohen and Kaplan 2007), using only built-in Spark expressions.

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. Sketches are mergeable: the sketch of
a union is the bottom ``k`` of the input sketches, so a text is sketched in chunks and a source document by document.
If a text has fewer than ``k`` shingles, its sketch contains them all and its estimates are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.llm.spans import bind_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_PART = 4096

_HEX_DIGITS = 16


def sketch(
    text: Column | str,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    part_size: int = SHINGLES_PER_PART,
) -> Column:
    """Compute the sketch of a full text, lowercased and split on whitespace.

    A non-blank text shorter than a shingle counts as one shingle. A null or blank text yields an empty sketch.
    ``part_size`` bounds the number of hashes in memory and does not affect the result.
    """

    def sketch_words(words: Column) -> Column:
        last = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))

        def merge_part(acc: Column, part_start: Column) -> Column:
            starts = F.sequence(part_start, F.least(part_start + (part_size - 1), last))
            return merge(
                acc,
                F.transform(
                    starts,
                    lambda start: F.xxhash64(F.slice(words, start, shingle_words)),
                ),
                k,
            )

        part_starts = F.when(
            F.size(words) > 0, F.sequence(F.lit(1), last, F.lit(part_size))
        ).otherwise(F.array())
        return F.aggregate(part_starts, F.array().cast("array<bigint>"), merge_part)

    return bind_once(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0),
        sketch_words,
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by(
    sketches: DataFrame,
    group_col: str,
    sketch_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge sketches into one per value of ``group_col``, including null.

    Spark limits each group to ``k`` distinct hashes per task before shuffling by group, so large groups do not
    cause skew.
    """
    hashes = sketches.select(
        F.col(group_col).alias("group"), F.explode_outer(sketch_col).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    return bottom_k.groupBy(F.col("group").alias(group_col)).agg(
        F.sort_array(F.collect_list("hash")).alias(sketch_col)
    )


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty sketches have similarity 1."""
    return _intersection_ratio(
        _comparable_hashes(F.array_union(left, right), left, right, k), left, right
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the query's shingles found in the reference, or return 1 if the query has none.

    Returns null if the reference is so much larger that none of the query's hashes fall in the range its sketch covers.
    """
    sample = _comparable_hashes(query, query, reference, k)
    return F.when(
        (F.size(sample) > 0) | (F.size(query) == 0),
        _intersection_ratio(sample, query, reference),
    )


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles as ``k - 1`` divided by the ``k``-th hash normalized to [0, 1]."""
    normalized_kth_hash = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash), F.size(hashes).cast("double")
    )


def to_fingerprint(hashes: Column) -> Column:
    """Serialize a sketch to a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch written by ``to_fingerprint``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("bigint"))


def _comparable_hashes(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Filter hashes to the range that both sketches cover, which gives a uniform sample."""
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**63 - 1))
    return bind_once(
        threshold, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
    )


def _intersection_ratio(sample: Column, left: Column, right: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), F.size(sample)), F.lit(1.0)
    )
