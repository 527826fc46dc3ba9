"""An exact prefix filter for probability Jaccard similarity, adapted from the set version by Xiao et al. (2008).

Define a text's odds as the ratio of its unshared weight to the weight it shares with another text. The similarity
of two texts is at most ``1 / (1 + the sum of their odds)``, so at threshold ``t`` that sum is at most the slack
``c = 1 / t - 1``. Order all shingles globally by ascending frequency, and consider the first that two texts share.

- All earlier shingles are unshared, so it lies in both prefixes: the positions where at least a fraction ``t`` of
  the weight remains. Template shingles are frequent and sort last, so they generate no candidate pairs.
- The overlap is at most the ``r`` shingles that one text has remaining at that position. If its odds up to there
  are ``p``, the other text's shingle count, minus ``c`` times the extra weight from repeated shingles, is at most
  ``r * (1 + c - p)``. The two sides of this inequality are the other text's ``bulk`` and the first text's ``reach``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworth.llm.frames import salted_join, store
from tillworth.llm.probminhash import compute_weighted_shingles
from tillworth.llm.shards import map_rows, iter_text_shards
from tillworth.llm.similarity import ROUNDING_TOLERANCE, SimilarityConfig
from tillworth.operators.joins import join_large


def shared_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group texts by rare ``shingle`` so that near duplicates in different clusters (``class``) share a group.

    Returns one row per text and group, with all input columns except ``text``. Texts that cannot have such a near
    duplicate are mostly filtered out. The cost is linear in the number of shingles, and hot keys are salted.
    """
    with_ids = store(texts.withColumn("number", F.monotonically_increasing_id()))
    prefixes = _prefixes(with_ids.select("text", "number"), similarity)
    entries = store(
        join_large(prefixes, with_ids.drop("text"), "number").drop("number")
    )
    group_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("n_rows"),
        F.min("bulk").alias("least_bulk"),
        F.max("reach").alias("most_reach"),
        F.expr("min(class) <> max(class) AS is_mixed"),
    )
    with_stats = salted_join(
        entries, store(group_stats.filter("n_rows > 1")), "shingle", "node"
    )
    candidates = with_stats.filter(
        "is_mixed AND least_bulk <= reach AND bulk <= most_reach"
    )
    return candidates.select("shingle", *texts.drop("text").columns)


def _prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix shingles that also occur in another text, with the ``bulk`` and ``reach`` bounds."""
    shingles = map_rows(
        texts,
        partial(_explode_shingles, similarity.shingle_words),
        "number bigint, shingle bigint, weight double, size int, total double",
    )
    doc_freqs = store(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    totals = shingles.groupBy("number").agg(
        F.max("size").alias("size"), F.max("total").alias("total")
    )
    shared = salted_join(shingles.drop("size", "total"), doc_freqs, "shingle", "number")
    by_freq_desc = Window.partitionBy("number").orderBy(F.desc("n_rows"), "shingle")
    running_window = by_freq_desc.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_totals = shared.withColumns(
        {
            "n_left": F.count("*").over(running_window),
            "left": F.sum("weight").over(running_window),
        }
    )
    slack = 1 / (similarity.threshold - 2 * ROUNDING_TOLERANCE) - 1
    odds = F.col("total") / F.col("left") - 1
    return (
        join_large(suffix_totals, totals, "number")
        .filter(odds <= slack)
        .select(
            "number",
            "shingle",
            (F.col("size") - slack * (F.col("total") - F.col("size"))).alias("bulk"),
            (F.col("n_left") * (1 + slack - odds)).alias("reach"),
        )
    )


def _explode_shingles(
    shingle_words: int, rows: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    for texts, text_ids in iter_text_shards(rows):
        shingles, weights = zip(
            *compute_weighted_shingles(texts, shingle_words), strict=True
        )
        sizes = np.array(list(map(len, shingles)), np.int32)
        yield pa.record_batch(
            {
                "number": np.repeat(text_ids, sizes),
                "shingle": np.concatenate(shingles).view(np.int64),
                "weight": np.concatenate(weights),
                "size": np.repeat(sizes, sizes),
                "total": np.repeat(
                    [text_weights.sum() for text_weights in weights], sizes
                ),
            }
        )
