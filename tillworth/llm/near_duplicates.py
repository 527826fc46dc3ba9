"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts whose signatures match on a band share a bucket, and two texts get an edge
if their exact probability Jaccard similarity meets the threshold. A cluster is a connected component of that graph.

Buckets are never expanded into all their pairs, and bucket size is not capped:

1. Each member is compared with a single hub, which resolves a group of near duplicates in linear time.
2. If that leaves thousands of members outside the hub's cluster, as happens with templated text, the exact
   ``prefix_filter`` splits the group by its rare shingles, also in linear time.
3. Members still outside the cluster are compared with all others in their candidate group (the ``circle`` column).

Every comparison checks the signatures and the exact ``bitmap_filter`` before sending a text to a tile. The resulting
clusters are the same as those from an all-pairs comparison within every bucket.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworth.llm.bitmap_filter import BITMAP_TYPE, bitmap
from tillworth.llm.components import connected_components
from tillworth.llm.frames import (
    content_digest,
    salted_join,
    pack,
    row_key,
    split_join_candidates,
    store,
    text_bytes,
)
from tillworth.llm.prefix_filter import shared_prefixes
from tillworth.llm.probminhash import (
    band_hashes,
    compute_weighted_shingles,
    compute_signatures,
)
from tillworth.llm.shards import apply_per_shard
from tillworth.llm.similarity import DEFAULT_SIMILARITY_CONFIG, SimilarityConfig
from tillworth.llm.tiles import find_candidate_members, find_verified_edges
from tillworth.operators.joins import join_large


class Duplicates(NamedTuple):
    """The cluster ``members`` and verified ``links`` returned by ``find_duplicates``."""

    members: DataFrame
    links: DataFrame


class _SearchResult(NamedTuple):
    """Each row's ``key`` and ``digest``; each digest's ``n_rows``, ``node`` and ``root``; and the edges between nodes."""

    rows: DataFrame
    texts: DataFrame
    links: DataFrame


def find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> Duplicates:
    """Cluster exact and near duplicates using ``doc_id`` and ``text``, and return the members and supporting edges.

    ``members`` has one row per document: its ``doc_id``, the smallest ID in its cluster as ``class_id``, and the
    smallest ID with identical text as ``copy_of``. ``class_size`` and ``class_links`` count the cluster's rows and
    edges. ``linked_to`` and ``similarity`` describe the text's highest-similarity edge, and are null if it has none.

    ``links`` has verified pairs of distinct texts: ``doc_id``, ``other_id``, ``class_id`` and exact ``similarity``.
    These edges span every cluster. Candidate pairs that were already connected are neither compared nor listed.

    Texts are compared in full. Null is treated as empty, and a text with no words clusters only with its exact
    duplicates. Different texts with the same ``doc_id`` are compared independently. A row with a null ``doc_id`` is
    assigned the cluster of an exact duplicate that has an ID, or null if there is none. Duplicate rows are preserved,
    other columns are ignored, and empty input produces two empty DataFrames.
    """
    rows, texts, raw_edges = _search_duplicates(docs, similarity)
    pairs = raw_edges.groupBy(
        F.least("one", "other").alias("node"), F.greatest("one", "other").alias("other")
    )
    edges = pairs.agg(F.max("similarity").alias("similarity"))
    edges_by_node = edges.union(edges.select("other", "node", "similarity")).groupBy(
        "node"
    )
    node_stats = edges_by_node.agg(
        F.count("*").alias("n_ends"),
        F.expr("max(struct(similarity, other.id)) AS strongest"),
    )
    node_stats = store(join_large(node_stats, texts.drop("digest"), "node"))
    cluster_stats = node_stats.groupBy("root").agg(
        F.count("*").alias("n_rows"),
        F.sum("n_rows").alias("class_size"),
        F.expr("sum(n_ends) div 2 AS class_links"),
    )
    enriched_nodes = salted_join(
        node_stats.drop("n_rows"), store(cluster_stats), "root", "node"
    ).drop("root", "n_rows")
    texts_with_id = join_large(
        texts.filter("node IS NOT NULL"), enriched_nodes, "node", "left"
    )
    text_stats = store(
        texts_with_id.unionByName(
            texts.filter("node IS NULL"), allowMissingColumns=True
        )
    )
    members = salted_join(rows, text_stats, "digest", "key").selectExpr(
        "key.id AS doc_id",
        "root.id AS class_id",
        "node.id AS copy_of",
        "coalesce(class_size, n_rows) AS class_size",
        "coalesce(class_links, 0) AS class_links",
        "strongest.id AS linked_to",
        "strongest.similarity",
    )
    links = join_large(edges, node_stats.select("node", "root"), "node").selectExpr(
        "node.id AS doc_id", "other.id AS other_id", "root.id AS class_id", "similarity"
    )
    return Duplicates(members, links)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_duplicates`` cluster, preserving all columns.

    Duplicate rows collapse to one, and rows with no cluster are deduplicated by text. Empty input stays empty.
    """
    rows, texts, _ = _search_duplicates(docs, similarity)
    duplicate_flags = (
        salted_join(rows, texts, "digest", "key")
        .groupBy("key")
        .agg(
            F.expr("count(*) > 1 AS is_repeated"),
            F.expr("any(key <> root) AS is_surplus"),
        )
    )
    flagged_keys = store(duplicate_flags.filter("is_repeated OR is_surplus"))
    candidates, unaffected = split_join_candidates(
        pack(docs, key=row_key()), flagged_keys, "key"
    )
    # Deduplicate map-side first, or the join would send every copy of a row to a single task.
    retained = join_large(
        candidates.dropDuplicates(["key"]), flagged_keys, "key", "left"
    ).filter("is_surplus IS NOT TRUE")
    return unaffected.select("row").union(retained.select("row")).select("row.*")


def _search_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> _SearchResult:
    signature_col = apply_per_shard(
        partial(_compute_signatures, similarity),
        "buckets array<bigint>, signature binary",
        "text",
    )
    rows = store(
        docs.select(
            row_key().alias("key"),
            content_digest().alias("digest"),
            signature_col.alias("signed"),
        )
    )
    texts = store(
        rows.groupBy("digest").agg(
            F.count("*").alias("n_rows"),
            F.min(F.when(F.col("key.id").isNotNull(), F.col("key"))).alias("node"),
            F.first("signed").alias("signed"),
        )
    )
    texts_with_id = texts.filter("node IS NOT NULL")
    hub_groups = _group_by_hub(_candidate_buckets(texts_with_id, similarity), "bucket")
    contents = _fetch_candidate_contents(
        docs, texts_with_id.select("node", "signed.signature"), hub_groups, similarity
    )

    def find_edges(members: DataFrame) -> DataFrame:
        candidates = find_candidate_members(
            join_large(members, contents.drop("text"), "node"), similarity
        )
        return find_verified_edges(candidates, contents, similarity)

    edges = find_edges(
        hub_groups.selectExpr(
            "hub AS circle", "node", "node AS class", "node = hub AS is_probe"
        )
    )
    roots = connected_components(edges.drop("similarity"))
    # Groups of two have already been fully compared.
    unresolved = store(_pool_by_hub_cluster(hub_groups, roots, least_size=3))
    if not unresolved.filter("is_probe").isEmpty():
        new_edges = find_edges(
            _split_large_groups(unresolved, roots, contents, similarity)
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            roots = connected_components(roots.union(new_edges.drop("similarity")))
    text_counts = texts.drop("signed")
    with_roots = join_large(
        text_counts.filter("node IS NOT NULL"), roots, "node", "left"
    )
    all_texts = with_roots.unionByName(
        text_counts.filter("node IS NULL"), allowMissingColumns=True
    )
    return _SearchResult(
        rows.drop("signed"),
        store(all_texts.withColumn("root", F.coalesce("root", "node"))),
        edges,
    )


def _compute_signatures(
    similarity: SimilarityConfig, texts: Sequence[bytes]
) -> list[tuple]:
    """Return each text's LSH buckets and one byte per register, enough to prune most candidates without the text."""
    profiles = compute_weighted_shingles(texts, similarity.shingle_words)
    registers = compute_signatures(profiles, similarity.registers)
    entries = zip(
        profiles,
        band_hashes(registers, similarity.bands),
        (registers >> 32).astype(np.uint8),
        strict=True,
    )
    return [
        (buckets if len(profile.shingles) else [], signature.tobytes())
        for profile, buckets, signature in entries
    ]


def _candidate_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and ``bucket`` to search. ``company`` is the total size of the node's shared buckets.

    Two texts that share ``t`` buckets must share one outside the ``t - 1`` largest of either. Dropping those buckets
    avoids comparing unrelated texts that quote the same popular passage.
    """
    entries = texts.select("node", F.explode("signed.buckets").alias("bucket"))
    bucket_sizes = store(
        entries.groupBy("bucket").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    node_window = Window.partitionBy("node")
    ranked = salted_join(entries, bucket_sizes, "bucket", "node").select(
        "node",
        "bucket",
        F.sum("n_rows").over(node_window).alias("company"),
        F.row_number()
        .over(node_window.orderBy(F.desc("n_rows"), "bucket"))
        .alias("crowding"),
    )
    return ranked.filter(F.col("crowding") >= similarity.shared_bands).drop("crowding")


def _group_by_hub(entries: DataFrame, group_col: str) -> DataFrame:
    """Return distinct (``hub``, ``node``) pairs, where each group's hub is its member with the highest ``company``."""
    entries = store(entries.select(group_col, "node", "company"))
    hubs = entries.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), F.expr("min(struct(-company, node)).node AS hub")
    )
    joined = salted_join(entries, store(hubs.filter("n_rows > 1")), group_col, "node")
    return store(joined.select("hub", "node").distinct())


def _fetch_candidate_contents(
    docs: DataFrame,
    signatures: DataFrame,
    hub_groups: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Fetch each group member's ``signature``, ``text``, ``n_bytes`` and ``bitmap`` without shuffling other documents."""
    candidates = join_large(signatures, hub_groups, "node", "left_semi")
    candidate_texts, _ = split_join_candidates(
        docs.select(row_key().alias("node"), text_bytes().alias("text")),
        hub_groups,
        "node",
    )
    contents = join_large(candidate_texts.dropDuplicates(["node"]), candidates, "node")
    shingle_words = similarity.shingle_words
    bitmaps = apply_per_shard(
        lambda texts: list(
            map(bitmap, compute_weighted_shingles(texts, shingle_words))
        ),
        BITMAP_TYPE,
        "text",
    )
    return store(contents.withColumns({"n_bytes": F.length("text"), "bitmap": bitmaps}))


def _pool_by_hub_cluster(
    hub_groups: DataFrame, roots: DataFrame, least_size: int
) -> DataFrame:
    """Merge groups of at least ``least_size`` by their hub's cluster, marking members of other clusters as probes."""
    sizes = (
        hub_groups.groupBy("hub")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") >= least_size)
    )
    hubs = join_large(sizes, roots.withColumnRenamed("node", "hub"), "hub", "left")
    hubs = store(hubs.selectExpr("hub", "n_rows", "coalesce(root, hub) AS circle"))
    members = (
        salted_join(hub_groups, hubs, "hub", "node").select("circle", "node").distinct()
    )
    with_clusters = join_large(members, roots, "node", "left").selectExpr(
        "circle", "node", "coalesce(root, node) AS class"
    )
    return with_clusters.selectExpr("*", "class <> circle AS is_probe")


def _split_large_groups(
    members: DataFrame,
    roots: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Split groups with too many probes into groups of texts that share a rare shingle."""
    sizes = members.groupBy("circle").agg(
        F.count("*").alias("n_rows"), F.count_if("is_probe").alias("n_probes")
    )
    sizes = store(sizes)
    is_large = F.col("n_probes") > similarity.crowd_probes
    if sizes.filter(is_large).isEmpty():
        return members
    with_sizes = salted_join(members, sizes, "circle", "node")
    # Prefer hubs from clusters that have already supplied one, which leaves the fewest probes.
    to_split = (
        with_sizes.filter(is_large)
        .groupBy("node", "class")
        .agg(F.expr("max(IF(is_probe, 0, n_rows)) AS company"))
    )
    candidate_texts, _ = split_join_candidates(
        contents.select("node", "text"), to_split := store(to_split), "node"
    )
    prefixes = shared_prefixes(
        join_large(to_split, candidate_texts, "node"), similarity
    )
    subgroups = _pool_by_hub_cluster(
        _group_by_hub(prefixes, "shingle"), roots, least_size=2
    )
    return with_sizes.filter(~is_large).select(members.columns).unionByName(subgroups)
