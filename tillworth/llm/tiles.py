"""Tiled pairwise comparison of the probes in each candidate group (``circle``) against the group's other members.

A group's probes are partitioned into rows and all its members into columns, so every pair involving a probe maps to
one tile of bounded size. Pairs are first prefiltered without their texts, using signatures and the exact
``bitmap_filter``. These are compact enough that a large group is prefiltered in panels spanning many tiles. Each text
is then shuffled only to the tiles where it still has a candidate match. Pairs are never materialised: a tile emits
only the edges that merge two of its equivalence classes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.bitmap_filter import Bitmaps
from tillworth.llm.frames import salted_join, split_join_candidates, store
from tillworth.llm.probminhash import probability_jaccard, compute_weighted_shingles
from tillworth.llm.shards import SHARD_BYTES, batch_by_size, map_rows
from tillworth.llm.similarity import ROUNDING_TOLERANCE, SimilarityConfig
from tillworth.operators.joins import join_large
from tillworth.operators.ranking import get_shuffle_partitions

# Per-row overhead added to each text's size, which bounds the number of rows in a tile.
_ROW_BYTES = 4096
# Cap a column's size at this multiple of the total probe size, at which point replicating the probes again is cheap.
_PROBES_PER_COLUMN = 32
# Panels per side for a large group. More are used only if a panel would exceed the maximum tiles per side.
_PANELS_PER_SIDE = 8
_MAX_TILES_PER_SIDE = 16

# The rows of a panel or tile in columnar form, keyed by column name and sorted by node.
_Columns = dict[str, Sequence]


def find_candidate_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with the tiles of its ``circle`` where it may have a near duplicate in another ``class``.

    ``members`` must also have ``is_probe``, ``signature``, ``bitmap`` and ``n_bytes``. A group without probes
    produces no tiles.
    """
    members = store(members.withColumn("weight", F.col("n_bytes") + _ROW_BYTES))
    probe_bytes = F.sum(F.when(F.col("is_probe"), F.col("weight")))
    total_bytes = F.sum("weight")
    layouts = members.groupBy("circle").agg(
        F.count("*").alias("n_rows"),
        F.ceil(probe_bytes / similarity.tile_bytes).alias("rows"),
        F.ceil(
            total_bytes
            / F.least(_PROBES_PER_COLUMN * probe_bytes, F.lit(similarity.tile_bytes))
        ).alias("columns"),
    )
    panel_count_sql = f"least({{0}}, greatest({_PANELS_PER_SIDE}, ceil({{0}} / {_MAX_TILES_PER_SIDE})))".format
    assignments = salted_join(members, store(layouts), "circle", "node").selectExpr(
        "*",
        "IF(is_probe, pmod(xxhash64(node), rows), NULL) AS row",
        "pmod(xxhash64(1, node), columns) AS column",
        f"{panel_count_sql('rows')} AS height",
        f"{panel_count_sql('columns')} AS width",
    )
    # Replicate each member to every panel containing its column, and each probe also to those containing its row.
    column_panels = (
        "transform(sequence(0L, height - 1), y -> struct(y AS y, column % width AS x))"
    )
    row_panels = "IF(is_probe, transform(sequence(0L, width - 1), x -> struct(row % height AS y, x AS x)), array())"
    panels = assignments.selectExpr(
        "*", f"inline(array_union({column_panels}, {row_panels}))"
    ).selectExpr(
        "xxhash64(circle, y, x) AS panel",
        *("circle", "row", "column", "node", "class", "signature", "bitmap"),
        "row % height <=> y AS is_probe",
        "column % width = x AS is_target",
    )
    schema = panels.select(
        "row", "column", "circle", "node", "class", "is_probe"
    ).schema.simpleString()
    candidates = _map_groups(panels, partial(_screen_panel, similarity), schema)
    return store(
        candidates.selectExpr(
            "xxhash64(circle, row, column) AS tile", "node", "class", "is_probe"
        )
    )


def find_verified_edges(
    candidates: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect each probe's class to the classes of all its near duplicates.

    ``candidates`` is the output of ``find_candidate_members``. ``contents`` has each ``node`` with its ``text``,
    ``signature`` and ``bitmap``. An edge has the endpoints ``one`` and ``other`` and their ``similarity``.
    """
    candidate_contents, _ = split_join_candidates(contents, candidates, "node")
    tiles = join_large(candidates, candidate_contents, "node").select(
        *candidates.columns, "signature", "bitmap", "text"
    )
    node_type = candidates.schema["node"].dataType.simpleString()
    return store(
        _map_groups(
            tiles,
            partial(_verify_tile, similarity),
            f"one {node_type}, other {node_type}, similarity double",
        )
    )


def _map_groups(
    rows: DataFrame, work: Callable[[_Columns], Iterator[tuple]], schema: str
) -> DataFrame:
    """Group the rows by the first column and apply ``work`` to each group."""
    columns = rows.columns

    def process_partition(partition: Iterator[tuple]) -> Iterator[list[tuple]]:
        groups = (
            dict(zip(columns, zip(*group_rows, strict=True), strict=True))
            for _, group_rows in groupby(partition, itemgetter(0))
        )
        return batch_by_size(
            (row for group in groups for row in work(group)),
            lambda _: _ROW_BYTES,
            SHARD_BYTES,
        )

    partitioned = rows.repartition(
        get_shuffle_partitions(rows), columns[0]
    ).sortWithinPartitions(columns[0], "node")
    return map_rows(partitioned, process_partition, schema)


def _encode_classes(group: _Columns) -> np.ndarray:
    class_ids = {}
    return np.array(
        [
            class_ids.setdefault(tuple(node.values()), len(class_ids))
            for node in group["class"]
        ]
    )


def _iter_candidate_matches(
    similarity: SimilarityConfig,
    group: _Columns,
    classes: np.ndarray,
    is_target: np.ndarray,
    is_also_probe: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets in other classes that pass both prefilters, highest similarity bound first.

    If a target is itself a probe (``is_also_probe``), only the earlier of the two handles the pair.
    """
    registers = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(
        len(classes), -1
    )
    bitmaps = Bitmaps(group["bitmap"])
    indices = np.arange(len(classes))
    for probe in np.flatnonzero(group["is_probe"]).tolist():
        targets = np.flatnonzero(
            is_target
            & (classes != classes[probe])
            & ~(is_also_probe & (indices < probe))
        )
        targets = targets[
            np.count_nonzero(registers[targets] == registers[probe], axis=1)
            >= similarity.shared_registers
        ]
        if len(targets):
            upper_bounds = bitmaps.most_similarity(probe, targets)
            n_candidates = np.count_nonzero(
                upper_bounds >= similarity.threshold - 2 * ROUNDING_TOLERANCE
            )
            yield probe, targets[
                np.argsort(-upper_bounds, kind="stable")[:n_candidates]
            ]


def _screen_panel(similarity: SimilarityConfig, panel: _Columns) -> Iterator[tuple]:
    rows = panel["row"]
    columns = np.array(panel["column"])
    probe_flags = {}
    role_masks = np.array(panel["is_target"]), np.not_equal(rows, None)
    for probe, candidates in _iter_candidate_matches(
        similarity, panel, _encode_classes(panel), *role_masks
    ):
        for column, target in zip(
            columns[candidates].tolist(), candidates.tolist(), strict=True
        ):
            probe_flags[rows[probe], column, probe] = True
            probe_flags.setdefault((rows[probe], column, target), False)
    for (row, column, member), is_probe in probe_flags.items():
        yield row, column, panel["circle"][member], panel["node"][member], panel[
            "class"
        ][member], is_probe


def _verify_tile(
    similarity: SimilarityConfig, tile: _Columns
) -> Iterator[tuple[dict, dict, float]]:
    classes = _encode_classes(tile)
    shingles = compute_weighted_shingles(tile["text"], similarity.shingle_words)
    for probe, candidates in _iter_candidate_matches(
        similarity,
        tile,
        classes,
        np.ones(len(shingles), bool),
        np.array(tile["is_probe"]),
    ):
        for target in candidates.tolist():
            if classes[target] == classes[probe]:
                continue
            jaccard = probability_jaccard(shingles[probe], shingles[target])
            if jaccard >= similarity.threshold - ROUNDING_TOLERANCE:
                classes[classes == classes[target]] = classes[probe]
                yield tile["node"][probe], tile["node"][target], min(jaccard, 1.0)
