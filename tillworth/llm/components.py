"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.frames import salted_join, store
from tillworth.sources.scratch import iterate


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node of its component.

    Roots themselves are omitted. No step adds edges, and the number of steps is logarithmic in component size. Each
    step stays materialized until the next is written, so losing an executor recomputes at most one. Hot nodes are salted.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = store(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS other"
        ).distinct()
    )
    return iterate(edges, _contract).withColumnRenamed("other", "root")


def _contract(edges: DataFrame) -> DataFrame | None:
    """Apply one large-star and one small-star step, or return None if every component is already a star."""
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    min_neighbours = _min_neighbours(edges.union(reversed_edges))
    if min_neighbours.filter("lowest < node AND n_rows > 1").isEmpty():
        return None
    # Link each node's larger neighbours, then the node and its smaller neighbours, to its neighbourhood minimum.
    large_star = salted_join(reversed_edges, min_neighbours, "node", "other")
    edges = store(
        large_star.selectExpr("other AS node", "least(lowest, node) AS other")
    )
    small_star = salted_join(edges, _min_neighbours(edges), "node", "other")
    return store(
        small_star.selectExpr(
            "IF(other = lowest, node, other) AS node", "lowest AS other"
        ).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return store(
        edges.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("n_rows")
        )
    )
