"""Pair each document with the next one by ID and compare their sketches, using only built-in Spark expressions.

Crawls and exports assign consecutive IDs to the pages of a site and to the revisions of a page. Similarity between
adjacent documents therefore reveals runs of boilerplate or revisions with one shuffle and no similarity search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.literals import array_literal
from tillworth.llm.fingerprints import (
    containment,
    distinct_shingles,
    resemblance,
    sketch,
    to_fingerprint,
)
from tillworth.llm.frames import pack, row_key, store, unpack
from tillworth.operators.ranking import get_shuffle_partitions

_SLICES_PER_TASK = 32


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the next row by descending ``doc_id``, wrapping from last to first.

    Null IDs sort last, and ties are broken by a hash of ``text``, so duplicate rows are adjacent. A single row is
    paired with itself, and empty input stays empty. An existing ``next`` column is replaced, and all other columns
    pass through.

    Rows are range-partitioned into slices, using sampled keys as upper bounds. Each boundary row is also copied to
    the next higher slice, where it sorts after that slice's own rows. The table is therefore shuffled once, and each
    task processes only its own slices.
    """
    rows = pack(docs, key=row_key().cast("struct<id: bigint, text_hash: bigint>"))
    keys = store(rows.select("key"))
    sample_interval = max(
        keys.count() // (_SLICES_PER_TASK * get_shuffle_partitions(rows)),
        _SLICES_PER_TASK,
    )
    sampled_keys = keys.filter(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) == 0
    ).union(keys.agg(F.max("key")))
    bounds = [
        row.key.asDict()
        for row in sampled_keys.filter("key IS NOT NULL")
        .distinct()
        .orderBy("key")
        .collect()
    ]
    bounds_array = array_literal(bounds, "struct<id: bigint, text_hash: bigint>")

    def binary_search_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, low + step - 1) < F.col("key"), low + step
        ).otherwise(low)

    steps = array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )
    assigned = rows.withColumn("home", F.aggregate(steps, F.lit(0), binary_search_step))
    next_slice = F.when(
        F.get(bounds_array, "home") == F.col("key"),
        (F.col("home") + 1) % max(len(bounds), 1),
    )
    slices = F.array_compact(F.array("home", next_slice))
    exploded = assigned.select(
        "key", "row", F.posexplode(slices).alias("is_guest", "slice")
    )
    # Selecting the columns inside the window would make Spark shuffle them a second time.
    next_row = F.lead("row").over(
        Window.partitionBy("slice").orderBy("is_guest", F.desc("key"))
    )
    paired = exploded.withColumn("following", next_row).filter("is_guest = 0")
    return unpack(
        paired,
        next=F.struct(*(F.col("following")[name].alias(name) for name in columns)),
    )


def with_next_sketch(docs: DataFrame, *columns: str) -> DataFrame:
    """Add a ``sketch`` of each full ``text``, then apply ``with_next`` to ``doc_id``, ``sketch`` and ``columns``."""
    return with_next(
        docs.withColumn("sketch", sketch("text")), "doc_id", "sketch", *columns
    )


def similarity_report(paired: DataFrame, *version_cols: str) -> DataFrame:
    """Report the ``fingerprint`` of each ``with_next_sketch`` row and its similarity to the next document.

    ``near_next`` estimates resemblance, and ``kept_in_next`` estimates containment: the fraction of the document's
    shingles also found in the next one. Each of ``version_cols`` names a column with another version of the text,
    which is fingerprinted, hashed and compared in the same way. Null is treated as empty, and identical texts get
    identical estimates.
    """
    doc_sketch = F.col("sketch")

    def similarity_columns(name: str, other: Column) -> list[Column]:
        return [
            resemblance(doc_sketch, other).alias(f"near_{name}"),
            containment(doc_sketch, other).alias(f"kept_in_{name}"),
        ]

    columns = [
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        to_fingerprint(doc_sketch).alias("fingerprint"),
        distinct_shingles(doc_sketch).alias("distinct_shingles"),
        F.col("next.doc_id").alias("next_id"),
        *similarity_columns("next", F.col("next.sketch")),
    ]
    for version in version_cols:
        other = F.col(f"{version}_sketch")
        digest = F.sha2(F.coalesce(version, F.lit("")), 256).alias(f"{version}_sha256")
        columns += [
            digest,
            to_fingerprint(other).alias(f"{version}_fingerprint"),
            *similarity_columns(version, other),
        ]
    return paired.withColumns(
        {f"{version}_sketch": sketch(version) for version in version_cols}
    ).select("doc_id", *columns)
