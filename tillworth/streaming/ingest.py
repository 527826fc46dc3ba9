"""Streaming ingestion of point-of-sale export files from a landing directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworth.functions.money import TOTAL_TYPE, total
from tillworth.operators import exports
from tillworth.operators.history import with_calendar
from tillworth.operators.joins import attach_lookup
from tillworth.plans.exports import resolve_export_source
from tillworth.schemas import EXPORT_ARCHIVE
from tillworth.sources import files
from tillworth.sources.export_files import (
    list_exports,
    number_lines,
    restore_exports,
    stream_exports,
)
from tillworth.sources.output import Output, run_concurrently
from tillworth.sources.scratch import materialize
from tillworth.sources.stored import StoredTable
from tillworth.sources.tables import resolve_table_location
from tillworth.streaming.running import is_batch_committed, run_stream


def _prepare_watched_folder(source: str, out: Output) -> str:
    """Return the directory to watch for export files. For an archive source, restore any new files on each start."""
    spark = out.spark
    marker_path = out.path("source.txt")
    location = resolve_table_location(out.spark, source, EXPORT_ARCHIVE)
    export_source = resolve_export_source(spark, source)
    if not files.exists(spark, marker_path):
        files.create_text(spark, marker_path, location)
    if (recorded_location := files.read_text(spark, marker_path)) != location:
        raise FileExistsError(
            f"{out.folder} follows {recorded_location}; give {location} an output folder of its own."
        )
    if isinstance(export_source, str):
        return export_source
    landing_dir = files.make_folder(spark, out.path("exports"))
    restored_df = (
        list_exports(spark, landing_dir)
        .selectExpr("file_name", "true AS is_restored")
        .distinct()
    )
    new_df = attach_lookup(
        export_source, restored_df, "file_name", spread_by="line_no"
    ).filter("is_restored IS NULL")
    if not new_df.isEmpty():
        # Stage the files and publish them with a single rename so that the stream never reads a partial file.
        batch_dir = f"delivery-{uuid.uuid4().hex}"
        restore_exports(exports.with_headers(new_df), out.path(f"_{batch_dir}"))
        files.rename(spark, out.path(f"_{batch_dir}"), f"{landing_dir}/{batch_dir}")
    return landing_dir


def stream_export_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest export files as they arrive, quarantine invalid lines, and update monthly sales totals.

    Files are deduplicated by name; duplicates are recorded in ``repeated_files`` and skipped.
    """
    out = Output(spark, output, resume=True)
    sales_lines, quarantine, ledger, duplicate_files, totals = (
        StoredTable(spark, out.path(name))
        for name in (
            "sales_lines",
            "quarantine",
            "ledger",
            "repeated_files",
            "monthly_totals",
        )
    )
    ledger.create(
        StructType.fromDDL("file_name string, first_line bigint, path string")
    )
    totals.create(StructType.fromDDL(f"ymo date, n_lines bigint, gross {TOTAL_TYPE}"))

    def deduplicate_files(lines_df: DataFrame, part: str) -> DataFrame:
        incoming_df = lines_df.select(*exports.CHUNK_KEY, "path").distinct()
        resolved_df = materialize(
            exports.with_canonical_path(incoming_df, ledger.read())
        )
        ledger.put(
            part, resolved_df.filter("path = counted_path").select(incoming_df.columns)
        )
        duplicates_df = resolved_df.filter("path <> counted_path").select(
            "path", "counted_path"
        )
        if duplicates_df.isEmpty():
            return lines_df
        duplicate_files.put(part, duplicates_df)
        return attach_lookup(
            lines_df, duplicates_df, "path", spread_by="line_no"
        ).filter("counted_path IS NULL")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(totals, batch_id):
            return
        part = f"batch-{batch_id}"
        parsed_df = exports.parse_and_materialise(
            deduplicate_files(number_lines(batch_df), part)
        )
        run_concurrently(
            spark,
            lambda: sales_lines.put(part, exports.get_valid_records(parsed_df)),
            lambda: quarantine.put(part, exports.get_rejected_lines(parsed_df)),
        )
        increments_df = with_calendar(sales_lines.read_part(part)).selectExpr(
            "ymo", "1L AS n_lines", "gross"
        )
        by_month = totals.read().unionByName(increments_df).groupBy("ymo")
        totals.replace(
            by_month.agg(F.expr("sum(n_lines) AS n_lines"), total().alias("gross")),
            batch=batch_id,
        )

    run_stream(
        stream_exports(spark, _prepare_watched_folder(source, out)),
        process_batch,
        out,
        every,
    )
    return totals.read()
