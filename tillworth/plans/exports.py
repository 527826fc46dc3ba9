"""Jobs that ingest point-of-sale exports.

The source is either a folder of export files or an archive table that stores one row per file line.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworth.functions.money import TOTAL_TYPE, total_or_zero
from tillworth.operators import exports
from tillworth.operators.exports import CHUNK_KEY
from tillworth.operators.ranking import with_row_number
from tillworth.schemas import EXPORT_ARCHIVE
from tillworth.sources.export_files import (
    read_first_lines,
    list_exports,
    number_lines,
    restore_exports,
    scan_exports,
    scan_export_paths,
)
from tillworth.sources.output import Output, run_concurrently
from tillworth.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillworth.sources.stored import StoredTable
from tillworth.sources.tables import (
    fingerprint_rows,
    is_text_location,
    resolve_table_location,
    read_table,
)

_LEDGER_SCHEMA = (
    "file_name string, first_line bigint, path string, is_accepted boolean, n_lines bigint, n_loaded bigint, "
    f"n_rejected bigint, gross {TOTAL_TYPE}"
)


def resolve_export_source(spark: SparkSession, source: str) -> str | DataFrame:
    """Return the export folder path for a file source, or a DataFrame for an archive table."""
    location = resolve_table_location(spark, source, EXPORT_ARCHIVE)
    return (
        location
        if is_text_location(spark, location)
        else read_table(spark, location, EXPORT_ARCHIVE)
    )


def resolve_export_folder(spark: SparkSession, source: str) -> str:
    """Return the export folder path. An archive table is first restored to files in scratch space."""
    export_source = resolve_export_source(spark, source)
    if isinstance(export_source, str):
        return export_source
    folder = f"{create_scratch_folder(spark)}/exports"
    restore_exports(exports.with_headers(export_source), folder)
    return folder


def fingerprint_exports(spark: SparkSession, source: str) -> tuple:
    """Return a fingerprint of the archive's rows, or of the files' names, sizes and modification times."""
    export_source = resolve_export_source(spark, source)
    return fingerprint_rows(
        list_exports(spark, export_source).drop("path")
        if isinstance(export_source, str)
        else export_source
    )


def _read_lines_with_headers(spark: SparkSession, source: str) -> DataFrame:
    """Read lines and their file headers directly from the source, without restoring an archive to files."""
    export_source = resolve_export_source(spark, source)
    return (
        number_lines(scan_exports(spark, export_source))
        if isinstance(export_source, str)
        else exports.with_headers(export_source)
    )


def _load(spark: SparkSession, source: str, out: Output, delimiter: str) -> DataFrame:
    """Load the exports that use the given delimiter.

    Files with another supported delimiter are left to their own job; unrecognised files are quarantined.
    """
    lines_df = number_lines(scan_exports(spark, resolve_export_folder(spark, source)))
    other_headers = [
        exports.expected_header(other)
        for other in exports.DELIMITERS
        if other != delimiter
    ]
    parsed_df = exports.parse_and_materialise(
        lines_df.filter(~F.col("header").isin(other_headers))
    )
    output_tables = out.write_all(
        sales_lines=exports.get_valid_records(parsed_df),
        quarantine=exports.get_rejected_lines(parsed_df),
    )
    return output_tables["sales_lines"]


def load_tab_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the tab-delimited exports into a typed table of sales lines, and quarantine invalid records."""
    return _load(spark, source, Output(spark, output), "tab")


def load_comma_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the comma-delimited exports into a typed table of sales lines, and quarantine invalid records."""
    return _load(spark, source, Output(spark, output), "comma")


def export_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine every invalid export line with its file name, line number and rejection reason."""
    out = Output(spark, output)
    parsed_df = exports.parse_lines(_read_lines_with_headers(spark, source))
    return out.write("quarantine", exports.get_rejected_lines(parsed_df))


def preview_exports(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Detect each export's delimiter and return its first records, without reading the rest of the file."""
    export_source = resolve_export_source(spark, source)
    return exports.preview_files(
        (
            read_first_lines(spark, export_source, size)
            if isinstance(export_source, str)
            else export_source
        ),
        size,
    )


def trial_load_exports(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Apply the declared schema to each export's first records, as a dry run before loading large files."""
    return exports.dry_run_load(
        read_first_lines(spark, resolve_export_folder(spark, source), size), size
    )


def infer_export_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each export's column types to detect drift from the declared schema."""
    return exports.infer_column_types(
        exports.parse_lines(_read_lines_with_headers(spark, source))
    )


class ExportLoader:
    """Appends each export file under a folder to the sales lines table exactly once, tracking files in a ledger.

    Each batch writes one part to the sales lines and quarantine tables, then commits by writing to the ledger.
    Parts are named after the ledger version, so a batch that fails before committing stays pending and the next
    batch overwrites its partial output. Files are deduplicated by name; duplicates are listed in
    ``repeated_files`` and not loaded.
    """

    def __init__(self, out: Output):
        self.spark = out.spark
        self.lines, self.quarantine, self.ledger, self.repeats = (
            StoredTable(out.spark, out.path(name))
            for name in ("sales_lines", "quarantine", "ledger", "repeated_files")
        )
        self.ledger.create(StructType.fromDDL(_LEDGER_SCHEMA))

    def load_pending(self, folder: str, files_per_batch: int) -> None:
        """Load the files not yet in the ledger. The file list is staged in a table and processed in batches."""
        files_df = list_exports(self.spark, folder).select(*CHUNK_KEY, "path")
        candidates_df = materialize(
            exports.with_canonical_path(files_df, self.ledger.read())
        )
        duplicates_df = candidates_df.filter("path <> counted_path").select(
            "path", "counted_path"
        )
        if not duplicates_df.isEmpty():
            self.repeats.replace(duplicates_df)
        pending_df = with_row_number(
            candidates_df.filter("path = counted_path AND NOT is_done"),
            ["path"],
            "number",
        )
        for batch_index in range(math.ceil(pending_df.count() / files_per_batch)):
            with scratch_scope():
                self._load(
                    pending_df.filter(
                        f"(number - 1) div {files_per_batch} = {batch_index}"
                    ).select(files_df.columns)
                )

    def _load(self, batch: DataFrame) -> None:
        part_name = f"batch-{self.ledger.latest.version}"
        parsed_df = exports.parse_and_materialise(
            number_lines(
                scan_export_paths(self.spark, [row.path for row in batch.collect()])
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.put(part_name, exports.get_valid_records(parsed_df)),
            lambda: self.quarantine.put(
                part_name, exports.get_rejected_lines(parsed_df)
            ),
        )
        self.ledger.put(
            part_name,
            batch.join(exports.compute_load_stats(parsed_df), CHUNK_KEY, "left"),
        )

    def report(self) -> DataFrame:
        """Return the ledger aggregated to one row per file."""
        count_cols = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_lines", "n_loaded", "n_rejected")
        )
        status_col = F.expr("IF(bool_or(is_accepted), 'loaded', 'refused') AS status")
        return (
            self.ledger.read()
            .groupBy("file_name")
            .agg(status_col, *count_cols, total_or_zero().alias("gross"))
        )


def export_load_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Append exports not yet in the ledger to the sales lines table, and return the ledger report.

    After an interruption, rerun with the same output to resume from the first uncommitted batch.
    """
    loader = ExportLoader(Output(spark, output, resume=True))
    loader.load_pending(resolve_export_folder(spark, source), files_per_batch)
    return loader.report()
