"""Read export files line by line, and restore them from the archive table.

Gzip files are not splittable, so an export is restored as chunks of bounded length. Each chunk is itself a
valid export: the header followed by consecutive lines. Its partition path encodes the export's name and the
chunk's starting line. Files delivered by the point-of-sale systems are read the same way, as a single chunk.

Plain text cannot represent gaps in line numbers or embedded line breaks. A chunk with either uses the
tagged encoding: each line consists of its line number, a space, and its URL-encoded text.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.sources.file_heads import read_file_heads
from tillworth.sources.scratch import materialize
from tillworth.sources.tables import build_file_stream_reader

LINES_PER_CHUNK = 250_000

# Chunk path layout: more=_<name suffix>/piece=<first line>_<first or later>_<plain or tagged>_<name prefix>.
# The export's name is URL-safe Base64, split across the two folders to stay within the folder name length limit.
_CHUNK_PATH_PATTERN = (
    r"/more=_([^/]*)/piece=(-?[0-9]+)_(first|later)_(plain|tagged)_([^/]*)/[^/]+$"
)
_NAME_PREFIX_LENGTH = 200
# Text that does not round-trip through a text file: line breaks and a leading byte order mark.
_NEEDS_ESCAPING = (
    r"contains({0}, '\n') OR contains({0}, '\r') OR startswith({0}, '\uFEFF')"
)
# Lines are counted, and later joined to their counts, in blocks of 2 ** _BLOCK_BITS rows.
_BLOCK_BITS = 20


def restore_exports(
    lines_with_headers: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write lines with headers to a new folder as gzipped chunks that ``number_lines`` can read back."""
    chunk_window = "OVER (PARTITION BY run, file_name)"
    has_gaps = f"max(line_no) {chunk_window} - min(line_no) {chunk_window} >= count(*) {chunk_window}"
    needs_escaping = f"max({_NEEDS_ESCAPING.format('raw_text')} OR {_NEEDS_ESCAPING.format('header')}) {chunk_window}"
    encoded_columns = {
        column: F.expr(
            f"IF(is_tagged, concat(line_no, ' ', url_encode({column})), {column})"
        )
        for column in ("header", "raw_text")
    }
    chunks = (
        lines_with_headers.selectExpr(
            "*", f"xxhash64(file_name, line_no div {lines_per_piece}) AS run"
        )
        .selectExpr(
            "*",
            f"min(line_no) {chunk_window} AS first_line",
            f"max(is_header) {chunk_window} AS is_first",
            f"{has_gaps} OR {needs_escaping} AS is_tagged",
        )
        .withColumns(
            {
                **encoded_columns,
                "name": F.expr(r"translate(base64(file_name), '+/=\r\n', '-_')"),
            }
        )
        .selectExpr(
            "line_no",
            r"IF(line_no = first_line AND NOT is_first, concat(header, '\n', raw_text), raw_text) AS value",
            f"concat('_', substring(name, {_NAME_PREFIX_LENGTH + 1})) AS more",
            f"""concat_ws('_', first_line, IF(is_first, 'first', 'later'), IF(is_tagged, 'tagged', 'plain'),
                          left(name, {_NAME_PREFIX_LENGTH})) AS piece""",
        )
    )
    sorted_chunks = chunks.sortWithinPartitions("more", "piece", "line_no").drop(
        "line_no"
    )
    sorted_chunks.write.partitionBy("more", "piece").option(
        "maxRecordsPerFile", 0
    ).text(folder, compression="gzip")


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with their ``path``, ``size``, ``modified`` time and metadata parsed from the path."""
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    paths = listing.selectExpr(
        "_metadata.file_path AS path", "length AS size", "modificationTime AS modified"
    )
    return paths.withColumns(_parse_chunk_path())


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under the folder as text, for use with ``number_lines``."""
    return _with_file_metadata(
        spark.read.schema("value string").text(folder, recursiveFileLookup=True)
    )


def scan_export_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like ``scan_exports``, but read only the given paths from ``list_exports`` without relisting the folder."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    return _with_file_metadata(
        spark.read.schema("value string").text(escaped_paths, recursiveFileLookup=True)
    )


def read_first_lines(spark: SparkSession, folder: str, limit: int) -> DataFrame:
    """Read only the header and first ``limit`` non-empty lines of each file under the folder, as lines with headers."""
    return _to_lines_with_headers(
        read_file_heads(list_exports(spark, folder), limit).withColumns(
            _parse_chunk_path()
        )
    )


def stream_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_exports``, but stream files as they arrive in the folder."""
    return _with_file_metadata(
        build_file_stream_reader(spark)
        .schema("value string")
        .text(folder, recursiveFileLookup=True)
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert scanned text to numbered lines with headers, including each chunk's ``path`` and ``first_line``.

    The text is decompressed once and materialized with an increasing ID that preserves line order. Later steps
    process that table in blocks of lines, so even a single large file is parsed in parallel.
    """
    block_key = ["path", "split", "block"]
    indexed = materialize(
        raw_lines.withColumn("place", F.monotonically_increasing_id())
    ).withColumn("block", F.shiftright("place", _BLOCK_BITS))
    file_window = "OVER (PARTITION BY path ORDER BY split, block)"
    blocks = (
        indexed.groupBy(*reversed(block_key))
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(place) AS start"),
            F.expr("min_by(value, place) AS top"),
        )
        .selectExpr(
            *block_key,
            f"sum(size) {file_window} - size - start AS shift",
            f"first(top) {file_window} AS top",
        )
        .withColumns(_parse_chunk_path())
    )
    return _to_lines_with_headers(
        indexed.join(materialize(blocks), block_key).selectExpr(
            "*", "place + shift AS lines_above"
        )
    )


def _to_lines_with_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("lines_above > 0 OR NOT is_later").selectExpr(
        "file_name",
        """IF(is_tagged, bigint(substring_index(value, ' ', 1)), first_line + (lines_above - int(is_later)))
           AS line_no""",
        "IF(is_tagged, url_decode(substring_index(value, ' ', -1)), value) AS raw_text",
        "IF(is_tagged, url_decode(substring_index(top, ' ', -1)), top) AS header",
        "lines_above = 0 AS is_header",
        "first_line",
        "path",
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS split", "value"
    )


def _parse_chunk_path() -> dict[str, Column]:
    """Return expressions that parse the export name and chunk metadata from the ``path`` column."""
    suffix, first_line, position, encoding, prefix = (
        F.regexp_extract("path", _CHUNK_PATH_PATTERN, group) for group in range(1, 6)
    )
    is_chunk = first_line != ""
    restored_name = F.unbase64(F.translate(F.concat(prefix, suffix), "-_", "+/")).cast(
        "string"
    )
    delivered_name = F.expr(
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    )
    return {
        "file_name": F.when(is_chunk, restored_name).otherwise(delivered_name),
        "first_line": F.when(is_chunk, first_line.cast("bigint")).otherwise(1),
        "is_later": position == "later",
        "is_tagged": encoding == "tagged",
    }
