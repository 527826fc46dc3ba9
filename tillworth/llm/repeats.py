"""Find all long repeated byte substrings in a corpus using sharded suffix arrays.

A suffix array covers only its own shard, so equal substrings must be routed to the same shard. Each window of
``min_bytes`` has an anchor (a minimizer): the minimum hash of its shorter substrings, which is the same for equal
windows. Texts are split into pieces of consecutive windows with the same anchor, and the pieces are partitioned by
anchor. Anchors are only used for routing; repeats are detected from each shard's suffix array.

Three lossless optimizations keep shards small. Pieces whose anchor occurs only once are filtered out. Identical
pieces are deduplicated to at most two copies. Pieces with a skewed anchor, such as one inside a licence quoted by
a third of all documents, are split again and repartitioned using longer anchors.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.frames import (
    salted_join,
    pack,
    row_key,
    store,
    text_bytes,
    unpack,
    unpack_edited,
)
from tillworth.llm.shards import batch_by_size, map_rows, apply_per_shard
from tillworth.llm.spans import (
    SPANS_TYPE,
    bind_once,
    merge_spans,
    replace_spans,
    span,
    align_spans_to_characters,
)
from tillworth.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillworth.operators.ranking import get_shuffle_partitions

MIN_BYTES = 400
SHARD_BYTES = 2 << 20

_PIECES_TYPE = "array<struct<anchor: bigint, digest: binary, start: int, length: int, anchorings: int>>"
_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_PIECE = 1 << 10
_HASH_BASE = 0x9E3779B97F4A7C15
_END_OF_PIECE, _FIRST_BYTE = 1, 2


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges of ``text`` covered by repeated substrings.

    A repeated substring is ``min_bytes`` of UTF-8 within a single document. Its other occurrence may be in the same
    document and may overlap it; all occurrences are marked. A span may start or end inside a multi-byte character.

    Null texts and texts shorter than ``min_bytes`` have no spans. Duplicate rows count as separate occurrences, and
    ``doc_id`` may be null or non-unique. An existing ``repeated_spans`` column is replaced, and all other columns
    pass through. Empty input gives empty output. ``shard_bytes`` limits the size of each suffix array and does not
    affect the result.
    """
    docs_with_spans = _join_repeated_spans(docs, min_bytes, shard_bytes)
    return unpack(
        docs_with_spans, repeated_spans=F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``, keeping partially covered characters.

    Every occurrence is removed, so deduplicate whole documents first. Rows are kept even if their text becomes empty.
    """
    text = F.col("row.text")
    docs_with_spans = _join_repeated_spans(docs, min_bytes, SHARD_BYTES).withColumn(
        "spans", align_spans_to_characters(text, F.col("spans"))
    )
    return unpack_edited(docs_with_spans, replace_spans(text, F.col("spans")))


def _join_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, math.ceil(min_bytes / 4), shard_bytes
    )
    return pack(docs, key=row_key()).join(repeated_spans, "key", "left")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the merged ``spans`` for each ``key`` whose text contains a repeat."""
    pieces_col = apply_per_shard(
        lambda shard: [list(split_into_pieces(t, window, anchor_bytes)) for t in shard],
        _PIECES_TYPE,
        "text",
    )
    pieces = store(
        texts.select("key", pieces_col.alias("pieces")).select(
            "key", F.inline("pieces")
        )
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("anchorings").alias("n_rows"))
        .filter("n_rows > 1")
    )
    candidates = store(
        salted_join(pieces, store(repeated_anchors), "anchor", "key, start").drop(
            "n_rows", "anchorings"
        )
    )
    distinct_pieces = store(
        candidates.groupBy("anchor", "digest", "length").agg(
            F.count("*").alias("n_rows"), F.min(F.struct("key", "start")).alias("place")
        )
    )
    piece_spans = store(
        _search_pieces(
            _with_text(distinct_pieces, texts), window, anchor_bytes, shard_bytes
        )
    )
    absolute_spans = F.transform(
        "spans", lambda s: span(s["start"] + F.col("start"), s["end"] + F.col("start"))
    )
    by_text = salted_join(candidates, piece_spans, "digest", "key, start").groupBy(
        "key"
    )
    text_spans = by_text.agg(F.flatten(F.collect_set(absolute_spans)).alias("spans"))
    return store(text_spans.withColumn("spans", merge_spans(F.col("spans"))))


def _with_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` of each distinct piece, read from the occurrence that ``place`` points to."""
    piece = F.struct("anchor", "digest", "n_rows", "length", "place.start")
    pieces_by_key = pieces.groupBy("place.key").agg(
        F.collect_list(piece).alias("pieces")
    )
    pieces_with_text = bind_once(
        F.col("text"),
        lambda text: F.transform(
            "pieces",
            lambda p: p.withField("text", F.substring(text, p.start + 1, p.length)),
        ),
    )
    return store(
        texts.join(pieces_by_key, "key")
        .dropDuplicates(["key"])
        .select(F.inline(pieces_with_text))
    )


def _search_pieces(
    pieces: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``digest``, ``n_rows`` and ``spans`` for each distinct piece that contains a repeat."""
    anchor_sizes = pieces.groupBy("anchor").agg(
        F.count("*").alias("n_rows"), F.sum("length").alias("load")
    )
    skewed_anchors = store(anchor_sizes.filter(F.col("load") > shard_bytes // 8))
    if anchor_bytes == window or skewed_anchors.isEmpty():
        return _search_shards(pieces, window, shard_bytes)
    joined = salted_join(
        pieces.withColumnRenamed("n_rows", "copies"),
        skewed_anchors,
        "anchor",
        "digest",
        "left",
    )
    joined = store(joined.drop("n_rows").withColumnRenamed("copies", "n_rows"))
    skewed_texts = joined.filter("load IS NOT NULL").selectExpr(
        "struct(digest, n_rows) AS key",
        "explode(array_repeat(text, int(least(n_rows, 2)))) AS text",
    )
    skewed_spans = _find_repeated_spans(
        skewed_texts, window, window - (window - anchor_bytes) // 8, shard_bytes
    )
    return _search_shards(
        joined.filter("load IS NULL"), window, shard_bytes
    ).unionByName(skewed_spans.select("key.*", "spans"))


def _search_shards(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    def search_partition(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        entries = (row for row in rows for _ in range(min(row[2], 2)))
        anchor_groups = (list(group) for _, group in groupby(entries, itemgetter(0)))
        for shard in batch_by_size(
            anchor_groups,
            lambda group: sum(len(entry[3]) for entry in group),
            shard_bytes,
        ):
            _, digests, counts, texts = zip(
                *(entry for group in shard for entry in group), strict=True
            )
            repeats = {
                digests[i]: (counts[i], spans)
                for i, spans in find_shard_repeats(texts, window).items()
            }
            yield [(digest, *result) for digest, result in repeats.items()]

    partitioned = pieces.select("anchor", "digest", "n_rows", "text").repartition(
        get_shuffle_partitions(pieces), "anchor"
    )
    return map_rows(
        partitioned.sortWithinPartitions("anchor"),
        search_partition,
        f"digest binary, n_rows bigint, spans {SPANS_TYPE}",
    )


def find_shard_repeats(
    texts: Sequence[bytes], window: int
) -> dict[int, list[tuple[int, int]]]:
    """Map the index of each text with repeats to its spans of consecutive windows that recur within the shard."""
    ends = np.cumsum([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + _FIRST_BYTE
    symbols = np.pad(np.insert(data, ends, _END_OF_PIECE), (0, 1))
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    predecessors, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    offsets = np.append(0, ends + np.arange(1, len(texts) + 1))
    remaining_bytes = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        offsets[-1]
    )
    matched = np.flatnonzero((lcp[:-1] >= window) & (remaining_bytes >= window))
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[matched] = is_repeated[predecessors[matched]] = True
    runs = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
    text_indices = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    spans = {}
    for text_index, (start, end) in zip(
        text_indices.tolist(),
        (runs - offsets[text_indices, None]).tolist(),
        strict=True,
    ):
        spans.setdefault(text_index, []).append((start, end - 1 + window))
    return spans


def split_into_pieces(
    text: bytes, window: int, anchor_bytes: int
) -> Iterator[tuple[int, bytes, int, int, int]]:
    """Yield the anchor, digest, start, length and anchor count of each piece. Every window is in exactly one piece.

    The anchor count is 2 if the anchor may occur twice in the piece (a possible internal repeat), otherwise 1.
    """
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        batch = text[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        values = np.frombuffer(batch, np.uint8).astype(np.uint64) * _HASH_BASE
        hashes = _sliding_reduce(values, anchor_bytes, _extend_hash).view(np.int64)
        anchors = _sliding_reduce(
            hashes,
            window - anchor_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        for run_start, run_end in pairwise([0, *boundaries.tolist(), len(anchors)]):
            anchor = anchors[run_start]
            anchor_count = min(
                np.count_nonzero(
                    hashes[run_start : run_end + window - anchor_bytes] == anchor
                ),
                2,
            )
            for start in range(run_start, run_end, _WINDOWS_PER_PIECE):
                piece = batch[
                    start : min(start + _WINDOWS_PER_PIECE, run_end) + window - 1
                ]
                yield int(anchor), xxhash.xxh3_128_digest(piece), offset + start, len(
                    piece
                ), int(anchor_count)


def _extend_hash(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    return left * pow(_HASH_BASE, distance, 1 << 64) + right


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        distance = min(covered, width - covered)
        values = combine(values[:-distance], values[distance:], distance)
        covered = covered + distance
    return values
