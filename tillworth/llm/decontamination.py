"""Detect and remove benchmark passages in training text.

One word-level FM-index is built per shard of documents, and every block of benchmark windows is streamed through
it. Documents are read once and never shuffled. Words are compared by value rather than by hash, so the result is
exact.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.benchmark_windows import (
    StoredWindows,
    Windows,
    phrases_before,
    store_windows,
)
from tillworth.llm.fm_index import FMIndex
from tillworth.llm.frames import pack, unpack, unpack_edited
from tillworth.llm.shards import SHARD_BYTES, apply_per_shard
from tillworth.llm.spans import SPANS_TYPE, replace_spans
from tillworth.llm.words import TokenizedShard, split_words

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
# The ellipsis is tokenized as a word, so the text on either side of a removed span cannot form a new match.
REMOVAL_MARKER = "\n[…]\n"

_OVERLAP_TYPE = f"n_words bigint, n_hit bigint, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
_ABSENT, _END_OF_TEXT, _FIRST_WORD = 0, 1, 2


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct describing where each ``text`` matches the benchmark (``item_id``, ``text``).

    A window is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter. The struct holds
    ``n_words``, the number of words covered by a match (``n_hit``), the sorted ``item_ids`` of the matching items,
    and the merged removal spans as word offsets (``word_spans``) and byte offsets (``spans``).

    Each block holds about ``block_bytes`` of the benchmark, and each index about ``shard_bytes`` of the documents.
    Neither affects the result; for a very large benchmark, larger shards reduce the number of searches.

    Each row is evaluated independently and in full, including duplicates. Null and empty texts have no words in either
    input. An item with a null id still matches but is not listed. An existing ``overlap`` column is replaced, and all
    other columns pass through. An empty benchmark matches nothing, and empty input yields empty output.
    """
    windows = store_windows(benchmark, window_words, block_bytes)
    return unpack(
        _search_overlaps(docs, windows, shard_bytes), overlap=F.col("overlap")
    )


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace each matched span with ``REMOVAL_MARKER``, and drop documents in which every word is matched.

    Documents with no match, including null and empty ones, are unchanged. All columns pass through.
    """
    with_overlap = _search_overlaps(
        docs, store_windows(benchmark, window_words, BLOCK_BYTES), shard_bytes
    )
    filtered = with_overlap.filter("overlap.n_hit < greatest(overlap.n_words, 1)")
    return unpack_edited(
        filtered,
        replace_spans(F.col("row.text"), F.col("overlap.spans"), REMOVAL_MARKER),
    )


def _search_overlaps(
    docs: DataFrame, blocks: StoredWindows, shard_bytes: int
) -> DataFrame:
    return pack(
        docs,
        overlap=apply_per_shard(
            partial(_compute_shard_overlaps, blocks),
            _OVERLAP_TYPE,
            "text",
            shard_bytes=shard_bytes,
        ),
    )


def _compute_shard_overlaps(
    blocks: StoredWindows, texts: Sequence[bytes]
) -> list[tuple]:
    shard = split_words(texts)
    index = FMIndex(np.insert(shard.ids + _FIRST_WORD, shard.bounds[1:], _END_OF_TEXT))
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for block in blocks:
        matched_windows = defaultdict(set)
        for doc_idx, window, start, end in _find_occurrences(block, shard, index):
            spans[doc_idx].append((start, end))
            matched_windows[doc_idx].add(window)
        for doc_idx, windows in matched_windows.items():
            spans[doc_idx] = _merge_spans(spans[doc_idx])
            item_ids[doc_idx].update(block.items_with(windows))
    return [
        (
            n_words,
            sum(end - start for start, end in spans[doc_idx]),
            sorted(item_ids[doc_idx] - {None}),
            spans[doc_idx],
            [shard.byte_span(doc_idx, *span) for span in spans[doc_idx]],
        )
        for doc_idx, n_words in enumerate(shard.counts.tolist())
    ]


def _find_occurrences(
    block: Windows, shard: TokenizedShard, index: FMIndex
) -> list[list[int]]:
    """Return [document index, window index, start word, end word] for each match of a block's windows in a shard."""
    vocab_symbols = pc.add(
        pc.index_in(block.vocabulary.cast(shard.vocabulary.type), shard.vocabulary),
        _FIRST_WORD,
    )
    symbols = vocab_symbols.fill_null(_ABSENT).to_numpy().astype(np.int32)[block.words]
    absent_cumsum = np.concatenate([[0], np.cumsum(symbols == _ABSENT)])
    candidates = np.flatnonzero(
        absent_cumsum[block.ends] == absent_cumsum[block.ends - block.lengths]
    )
    matches, positions = index.find(
        phrases_before(symbols, block.ends[candidates], block.lengths[candidates])
    )
    doc_offsets = shard.bounds + np.arange(len(shard.bounds))
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    windows = candidates[matches]
    starts = positions - doc_offsets[doc_indices]
    return np.column_stack(
        [doc_indices, windows, starts, starts + block.lengths[windows]]
    ).tolist()


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
