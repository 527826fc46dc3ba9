"""Run vectorized code over a DataFrame in shards: batches of consecutive rows in a partition, bounded by text size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillworth.llm.frames import text_bytes

SHARD_BYTES = 2 << 20

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 256
_ROWS_PER_BATCH = 256


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Yield batches of consecutive items with a total size of at most ``max_size``. An oversized item is batched alone."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def iter_text_shards(
    rows: Iterable[tuple], shard_bytes: int = SHARD_BYTES
) -> Iterator[tuple[Sequence, ...]]:
    """Yield each shard of rows as a tuple of columns. The first field of each row must be its text."""
    for shard in batch_by_size(rows, lambda row: len(row[0]) + _ROW_BYTES, shard_bytes):
        yield tuple(zip(*shard, strict=True))


def apply_per_shard(
    func: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Return a column computed by applying ``func`` to one shard at a time.

    ``func`` receives the texts as UTF-8 bytes (empty for nulls), followed by the values of any extra columns. It
    must return one value per row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in iter_text_shards(
            _iter_rows(map(pa.RecordBatch.from_struct_array, batches)), shard_bytes
        ):
            yield pa.array(func(*columns), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    shard_udf = F.arrow_udf(process_shards, result_type).asNondeterministic()
    return shard_udf(F.struct(text_bytes(text), *extra_cols))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields lists of result rows or Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in func(_iter_rows(batches)):
            is_batch = isinstance(rows, pa.RecordBatch)
            yield (
                rows
                if is_batch
                else pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))
            )

    return df.mapInArrow(process_partition, schema)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                ),
                strict=True,
            )
