"""A benchmark's word windows (n-grams), built by Spark in size-bounded blocks and written to shared storage.

Tasks read the blocks one at a time, so the benchmark is never collected to the driver or broadcast, regardless of
its size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.fm_index import NO_SYMBOL
from tillworth.llm.frames import store, text_bytes
from tillworth.llm.shards import resolve_file_system, map_rows
from tillworth.llm.words import split_words
from tillworth.sources import files
from tillworth.sources.scratch import create_scratch_folder

# Maximum number of blocks a task caches in memory across shards. Any others are re-read.
_MAX_CACHED_BLOCKS = 6
_BLOCK_SCHEMA = (
    "vocabulary array<binary>, item_ids array<string>, words array<int>, ends array<int>, lengths array<int>, "
    "holders array<int>, holder_bounds array<int>"
)


class Windows(NamedTuple):
    """The distinct word windows in a block of benchmark items.

    ``words`` holds the concatenated items as indices into ``vocabulary``. Window ``w`` is the ``lengths[w]`` words
    before ``ends[w]``. The items that contain it are ``holders[holder_bounds[w]:holder_bounds[w + 1]]``.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray

    def items_with(self, windows: Sequence[int]) -> list[str | None]:
        """Return the IDs of the items that contain any of the given windows."""
        item_indices = [
            self.holders[self.holder_bounds[window] : self.holder_bounds[window + 1]]
            for window in windows
        ]
        return self.item_ids.take(np.unique(np.concatenate(item_indices))).to_pylist()


@dataclass
class StoredWindows:
    """Window blocks stored in the named files of a folder, loaded lazily as a task iterates over them."""

    folder: str
    names: Sequence[str]
    _held: dict[str, list[Windows]] = field(default_factory=dict)

    def __iter__(self) -> Iterator[Windows]:
        for name in self.names:
            blocks = self._held[name] if name in self._held else self._read(name)
            if len(self._held) < _MAX_CACHED_BLOCKS:
                self._held[name] = blocks
            yield from blocks

    def _read(self, name: str) -> list[Windows]:
        fs, folder = resolve_file_system(self.folder)
        with fs.open_input_file(f"{folder}/{name}") as stream:
            table = ParquetFile(stream).read(use_threads=False)
        rows = (
            [column[i].values for column in table.columns] for i in range(len(table))
        )
        return [
            Windows(*row[:2], *(array.to_numpy() for array in row[2:])) for row in rows
        ]


def store_windows(
    benchmark: DataFrame, window_size: int, block_bytes: int
) -> StoredWindows:
    """Hash-partition distinct ``(item_id, text)`` rows into blocks and write their ``window_size``-word windows."""
    spark = benchmark.sparkSession
    items_df = store(
        benchmark.select(
            F.col("item_id").cast("string"), text_bytes().alias("text")
        ).distinct()
    )
    total_bytes = items_df.agg(
        F.sum(F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    keyed_df = items_df.select(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("block"), "*"
    )

    def build_blocks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for _, block in groupby(rows, itemgetter(0)):
            _, item_ids, texts = zip(*block, strict=True)
            yield [_block_row(item_ids, texts, window_size)]

    path = f"{create_scratch_folder(spark)}/blocks"
    blocks_df = map_rows(
        keyed_df.repartition(n_blocks, "block").sortWithinPartitions("block"),
        build_blocks,
        _BLOCK_SCHEMA,
    )
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(path)
    return StoredWindows(files.make_folder(spark, path), files.list_names(spark, path))


def phrases_before(
    symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row per end offset: the ``lengths[i]`` symbols before ``ends[i]``, left-padded with ``NO_SYMBOL``."""
    lookback = np.arange(lengths.max(initial=1), 0, -1, dtype=np.int32)
    return np.where(
        lookback <= lengths[:, None],
        symbols[np.maximum(ends[:, None] - lookback, 0)],
        NO_SYMBOL,
    )


def _block_row(
    item_ids: Sequence[str | None], texts: Sequence[bytes], window_size: int
) -> tuple:
    words = split_words(texts)
    item_indices = words.owners()
    lengths = np.minimum(words.counts, window_size)[item_indices]
    last_positions = np.flatnonzero(
        np.arange(len(item_indices)) - words.bounds[item_indices] + 1 >= lengths
    )
    windows = phrases_before(words.ids, last_positions + 1, lengths[last_positions])
    _, unique_indices, window_ids = np.unique(
        windows, axis=0, return_index=True, return_inverse=True
    )
    postings = item_indices[last_positions][np.argsort(window_ids)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(window_ids))])
    arrays = (
        words.ids,
        last_positions[unique_indices] + 1,
        lengths[last_positions[unique_indices]],
        postings,
        offsets,
    )
    return words.spellings(), item_ids, *(array.astype(np.int32) for array in arrays)
