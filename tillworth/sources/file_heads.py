"""Read only the first lines of many files in parallel. Spark's built-in readers have no per-file limit."""

import gzip
import io
import sys
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_file_heads(listing: DataFrame, limit: int) -> DataFrame:
    """Read the header (``top``) and next ``limit`` non-empty lines of each ``path``, as indexed ``value`` rows.

    When ``is_tagged`` is set, a line is empty if nothing follows its line number. Files are opened through PyArrow
    file systems, and line endings are handled as in Spark.
    """

    def read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if lines := _read_file_head(entry["path"], entry["is_tagged"], limit):
                rows = [
                    {
                        "path": entry["path"],
                        "top": lines[0][1],
                        "lines_above": n,
                        "value": v,
                    }
                    for n, v in lines
                ]
                yield pa.RecordBatch.from_pylist(rows)

    schema = "path string, top string, lines_above bigint, value string"
    return listing.select("path", "is_tagged").mapInArrow(read_heads, schema)


def _read_file_head(uri: str, is_tagged: bool, limit: int) -> list[tuple[int, str]]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        data = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
        lines = enumerate(
            line.removesuffix("\n")
            for line in io.TextIOWrapper(data, "utf-8-sig", "replace")
        )
        non_empty_lines = (
            (n, line)
            for n, line in lines
            if not n or (line.partition(" ")[2] if is_tagged else line)
        )
        try:
            return list(islice(non_empty_lines, limit + 1))
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise OSError(
                f"{uri} is damaged within its first {limit} records: {error}"
            ) from error
