"""Read input tables using their declared schemas.

A ``source`` is a data directory containing ``<table name>.parquet``, the path of the table itself (plain Parquet
or a stored table written by another job), or ``table:<name>`` for a table in the session catalog. The sales log
may also be delimited text.
"""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillworth.functions.delimited import MISSING_MARKERS, matches_fully
from tillworth.operators.joins import attach_lookup
from tillworth.operators.ranking import with_row_number
from tillworth.schemas import LOG, SALE_FIELDS, SALE_TYPES, InputTable
from tillworth.sources import files
from tillworth.sources.scratch import materialize
from tillworth.sources.stored import open_stored_table

CATALOG_PREFIX = "table:"
TEXT_SUFFIXES = (".gz", ".csv", ".tsv", ".txt")
BYTES_PER_BATCH = 1 << 40
ROW_CHECKSUM = "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38,0)))"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class DamagedLogError(ValueError):
    """Raised when a numeric field in a text log does not match its declared format."""


def resolve_table_location(spark: SparkSession, source: str, table: InputTable) -> str:
    """Return the table's path within ``source`` if that is a data directory, otherwise ``source`` itself."""
    source = str(source).rstrip("/")
    name = f"{table.name}.parquet"
    is_data_dir = not source.startswith(CATALOG_PREFIX) and files.contains(
        spark, source, name
    )
    return f"{source}/{name}" if is_data_dir else source


def is_text_location(spark: SparkSession, location: str) -> bool:
    """Return whether the location holds delimited text, based on one file's extension, or is an empty directory."""
    if location.startswith(CATALOG_PREFIX) or location.endswith(".parquet"):
        return False
    file_name = files.find_any_file_name(spark, location)
    return (
        file_name.lower().endswith(TEXT_SUFFIXES)
        if file_name
        else files.exists(spark, location)
    )


def read_table(spark: SparkSession, source: str, table: InputTable) -> DataFrame:
    """Read the declared columns of an input table, cast to their declared types."""
    location = resolve_table_location(spark, source, table)
    return _conform_to_schema(_open(spark, location, table), table.types, location)


def read_whole_table(spark: SparkSession, source: str, table: InputTable) -> DataFrame:
    """Read all columns of an input table, casting the declared columns and leaving the rest unchanged."""
    location = resolve_table_location(spark, source, table)
    df = _open(spark, location, table)
    _require_columns(df, table.types, location)
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in table.types.items()}
    )


def fingerprint_rows(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes as an order-independent fingerprint for change detection."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.select(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())


def fingerprint_files(spark: SparkSession, source: str, table: InputTable) -> tuple:
    """Fingerprint a table's files by path, size and modification time, without opening them."""
    files_df = spark.read.load(
        resolve_table_location(spark, source, table),
        "binaryFile",
        recursiveFileLookup=True,
    )
    return fingerprint_rows(
        files_df.select("path", "length", F.unix_millis("modificationTime"))
    )


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that processes a backlog in bounded micro-batches, regardless of file age."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, source: str, table: InputTable) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    location = resolve_table_location(spark, source, table)
    reader = build_file_stream_reader(spark)
    if location.startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            reader.table(location.removeprefix(CATALOG_PREFIX)), table.types, location
        )
    if open_stored_table(spark, location):
        raise FileNotFoundError(
            f"{location} is a stored table; a stream needs a folder to which files are added."
        )
    # The file stream source only accepts directories and globs, so use a glob for a single-file table.
    parent, name = posixpath.split(location)
    stream_path = (
        posixpath.join(parent, f"{{{name}}}")
        if files.is_file(spark, location)
        else location
    )
    schema = (
        _open(spark, location, table).schema
        if files.find_any_file_name(spark, location)
        else table.schema
    )
    return _conform_to_schema(
        reader.schema(schema).parquet(stream_path), table.types, location
    )


def read_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the sales log from a table or from TSV or CSV files with a header, optionally gzipped.

    If ``line_id`` is missing, lines are numbered sequentially across files in path order. This materializes them
    once, which also converts non-splittable gzip files into a splittable table.
    """
    location = resolve_table_location(spark, source, LOG)
    if is_text_location(spark, location):
        return _read_text_lines(spark, location)
    lines_df = _open(spark, location, LOG)
    if "line_id" in map(str.lower, lines_df.columns):
        return _conform_to_schema(lines_df, LOG.types, location)
    sales_df = _conform_to_schema(lines_df, SALE_TYPES, location)
    if location.startswith(CATALOG_PREFIX) or open_stored_table(spark, location):
        return _number_by_content(sales_df)
    return _number_by_position(_with_file_positions(sales_df))


def read_delimited(
    spark: SparkSession, path: str, delimiter: str = "\t", infer_types: bool = False
) -> DataFrame:
    """Read delimited files, taking column names from their shared header and treating empty and ``NA`` as null.

    Columns are strings unless ``infer_types`` is set, which requires an extra pass over the files. To preview
    an unfamiliar file, apply ``limit`` so that only its beginning is read.
    """
    df = spark.read.csv(
        path,
        sep=delimiter,
        header=True,
        escape='"',
        nullValue="NA",
        inferSchema=infer_types,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return df.replace(list(MISSING_MARKERS), None)


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven sale fields from delimited files, matching them by header name.

    A malformed line fails the read. For files that may contain any, use the export loaders, which quarantine them.
    """
    header = spark.read.text(path, recursiveFileLookup=True).first()
    raw_df = read_delimited(
        spark, path, "," if header and "\t" not in header.value else "\t"
    )
    _require_columns(raw_df, [field.heading for field in SALE_FIELDS], path)
    error_exprs = (
        F.when(
            ~matches_fully(F.col(field.heading), field.pattern),
            F.concat(F.lit(f"{field.heading}: "), field.heading),
        )
        for field in SALE_FIELDS
        if field.pattern
    )
    typed_cols = (
        F.col(field.heading).try_cast(field.type).alias(field.column)
        for field in SALE_FIELDS
    )
    positioned_df = _with_file_positions(
        raw_df.select(*typed_cols, F.coalesce(*error_exprs).alias("fault"))
    )
    if malformed_row := positioned_df.filter("fault IS NOT NULL").first():
        raise DamagedLogError(
            f"{malformed_row.path} has a malformed number in {malformed_row.fault}"
        )
    return _number_by_position(positioned_df)


def _with_file_positions(lines_df: DataFrame) -> DataFrame:
    """Materialize scanned lines with their file path, input split offset and an ID that increases within the split."""
    with_metadata_df = lines_df.selectExpr(
        "*", "_metadata.file_path AS path", "_metadata.file_block_start AS offset"
    )
    return materialize(
        with_metadata_df.withColumn("n", F.monotonically_increasing_id())
    )


def _number_by_position(positioned_df: DataFrame) -> DataFrame:
    """Assign sequential line IDs from 1, independent of how Spark splits files and packs them into tasks."""
    lines_df = positioned_df.selectExpr("*", "concat(offset, ' ', path) AS split")
    splits_df = lines_df.groupBy("path", "offset", "split").agg(
        F.expr("count(*) AS size"), F.expr("max(n) AS last")
    )
    # This unpartitioned window only processes one row per input split.
    id_offsets_df = splits_df.selectExpr(
        "split", "sum(size) OVER (ORDER BY path, offset) - last AS shift"
    )
    return attach_lookup(lines_df, id_offsets_df, "split", spread_by="n").selectExpr(
        "n + shift AS line_id", *SALE_TYPES
    )


def _number_by_content(lines_df: DataFrame) -> DataFrame:
    """Assign line IDs by sorting on column values, for sources with no file order.

    Only identical lines tie, so the result is deterministic.
    """
    return with_row_number(lines_df, ["dt_key", *SALE_TYPES], "line_id").select(
        *LOG.types
    )


def _open(spark: SparkSession, location: str, table: InputTable) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if stored_table := open_stored_table(spark, location):
        return stored_table.read()
    if is_text_location(spark, location):
        raise FileNotFoundError(
            f"{location} is neither the Parquet table {table.name} nor a folder that holds it."
        )
    return spark.read.parquet(location)


def _require_columns(df: DataFrame, columns: Iterable[str], location: str) -> None:
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{location} lacks the columns {missing_columns}; it has {df.columns}."
        )


def _conform_to_schema(
    df: DataFrame, column_types: dict[str, str], location: str
) -> DataFrame:
    _require_columns(df, column_types, location)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items())
    )
