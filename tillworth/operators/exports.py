"""Parse raw till export lines into typed records, with a rejection reason for every invalid line.

The input has one row per physical line: ``file_name``, ``line_no`` and ``raw_text``. Parsing also requires
``header``, the text of the file's first line, and ``is_header``. With those columns each line is parsed
independently, so file size does not matter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.delimited import (
    field_text,
    has_fields,
    has_valid_quoting,
    matches_fully,
    split_fields,
)
from tillworth.functions.money import total_or_zero
from tillworth.operators.joins import attach_lookup
from tillworth.schemas import SALE_COLUMNS, SALE_FIELDS
from tillworth.sources.scratch import materialize

# Supported till export delimiters, in the order they are checked against the header.
DELIMITERS = {"tab": "\t", "comma": ","}

# Identifies a delivered file or a restored chunk of one. The directory is not part of the key.
CHUNK_KEY = ["file_name", "first_line"]

# Pattern for inferring numeric columns. Values with leading zeros are treated as codes, not numbers.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"


def expected_header(delimiter: str) -> str:
    """Return the expected header line for the named delimiter."""
    return DELIMITERS[delimiter].join(field.heading for field in SALE_FIELDS)


def with_headers(lines: DataFrame) -> DataFrame:
    """Add ``header`` and ``is_header``. A file's header is the line with the lowest ``line_no``."""
    headers = lines.groupBy("file_name").agg(
        F.expr("min(line_no) AS _first"), F.expr("min_by(raw_text, line_no) AS header")
    )
    joined = attach_lookup(lines, headers, "file_name", spread_by="line_no")
    return joined.selectExpr("* EXCEPT (_first)", "line_no = _first AS is_header")


def parse_lines(lines_with_headers: DataFrame) -> DataFrame:
    """Add the seven fields as strings, the file-level ``is_accepted`` flag and each line's ``outcome``.

    The outcome is 'loaded', 'header', 'empty' or a rejection reason. A valid line needs only one regex match
    and is split only if its fields are used. Field values are meaningful only when the outcome is 'loaded' or
    'bad_number'.
    """
    line = F.col("raw_text")
    outcomes, fields = [], []
    for name, delimiter in DELIMITERS.items():
        uses_delimiter = F.col("header") == expected_header(name)
        outcome = (
            F.when(F.expr("is_header"), "header")
            .when(F.expr("raw_text = header"), "repeated_header")
            .when(
                has_fields(line, delimiter, [field.pattern for field in SALE_FIELDS]),
                "loaded",
            )
            .when(has_fields(line, delimiter, [None] * len(SALE_FIELDS)), "bad_number")
            .when(has_valid_quoting(line, delimiter), "field_count")
            .otherwise("bad_quoting")
        )
        outcomes.append(F.when(uses_delimiter, outcome))
        fields.append(F.when(uses_delimiter, split_fields(line, delimiter)))
    classified = lines_with_headers.withColumns(
        {
            "is_accepted": F.col("header").isin(*map(expected_header, DELIMITERS)),
            "outcome": F.coalesce(
                F.expr("IF(raw_text = '', 'empty', NULL)"),
                *outcomes,
                F.lit("unknown_header"),
            ),
            "_fields": F.coalesce(*fields),
        }
    )
    text_columns = {
        field.column: field_text(f"get(_fields, {index})")
        for index, field in enumerate(SALE_FIELDS)
    }
    return classified.withColumns(text_columns).drop("_fields")


def with_typed_fields(parsed: DataFrame) -> DataFrame:
    """Cast the seven fields to their declared types. They are null unless the outcome is 'loaded'."""
    casts = {
        f.column: F.expr(f"CAST(IF(outcome = 'loaded', {f.column}, NULL) AS {f.type})")
        for f in SALE_FIELDS
    }
    return parsed.withColumns(casts)


def parse_and_materialise(lines_with_headers: DataFrame) -> DataFrame:
    """Parse, cast and materialise lines for reuse by the valid record, reject and load statistics outputs."""
    parsed = with_typed_fields(parse_lines(lines_with_headers)).drop("header")
    return materialize(
        parsed.withColumn("raw_text", F.expr("IF(outcome = 'loaded', NULL, raw_text)"))
    )


def get_valid_records(typed: DataFrame) -> DataFrame:
    """Return the valid records with their file name and line number."""
    return typed.filter("outcome = 'loaded'").select(
        "file_name", "line_no", *SALE_COLUMNS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines verbatim, with file name, line number and reason, for the sender to fix."""
    rejected = parsed.filter("outcome NOT IN ('loaded', 'header', 'empty')")
    return rejected.selectExpr("file_name", "line_no", "outcome AS reason", "raw_text")


def compute_load_stats(typed: DataFrame) -> DataFrame:
    """Return each chunk's file acceptance flag, total, loaded and rejected line counts, and gross amount."""
    return typed.groupBy(CHUNK_KEY).agg(
        F.expr("bool_or(is_accepted) AS is_accepted"),
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(outcome = 'loaded') AS n_loaded"),
        F.expr("count_if(outcome NOT IN ('loaded', 'header', 'empty')) AS n_rejected"),
        total_or_zero().alias("gross"),
    )


def with_canonical_path(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``counted_path``, the canonical path for each chunk key, and ``is_done``, true if it is in the ledger.

    The ledger's path takes precedence, then the lowest ``path``. Any other path is a duplicate delivery.
    """
    joined = incoming.join(
        ledger.select(*CHUNK_KEY, F.col("path").alias("_done")), CHUNK_KEY, "left"
    )
    canonical_path = F.coalesce(
        "_done", F.min("path").over(Window.partitionBy(CHUNK_KEY))
    )
    return joined.withColumns(
        {"counted_path": canonical_path, "is_done": F.isnotnull("_done")}
    ).drop("_done")


def get_first_records(lines: DataFrame, max_records: int) -> DataFrame:
    """Return each file's first non-empty data lines, with the header columns and a 1-based ``record_no``."""
    # Spark also applies the window group limit before the shuffle, so each task emits only a few lines per file.
    # Empty lines are ranked separately rather than dropped, because the header may be empty.
    line_rank = F.row_number().over(
        Window.partitionBy("file_name", F.expr("raw_text = ''")).orderBy("line_no")
    )
    first_lines = lines.withColumn("_early", line_rank).filter(
        f"_early <= {max_records + 1}"
    )
    window = Window.partitionBy("file_name").orderBy("line_no")
    ranked = first_lines.withColumns(
        {"header": F.first("raw_text").over(window), "_at": F.row_number().over(window)}
    )
    return (
        ranked.filter("_at > 1 AND raw_text <> ''")
        .withColumn("record_no", F.row_number().over(window))
        .filter(f"record_no <= {max_records}")
        .selectExpr(
            "file_name",
            "record_no",
            "line_no",
            "raw_text",
            "header",
            "false AS is_header",
        )
    )


def preview_files(lines: DataFrame, max_records: int) -> DataFrame:
    """Return each file's first records as raw text, with the delimiter detected from its header."""
    delimiter = F.coalesce(
        *(
            F.when(F.col("header").contains(char), name)
            for name, char in DELIMITERS.items()
        ),
        F.lit("unknown"),
    )
    preview = get_first_records(lines, max_records).withColumn("delimiter", delimiter)
    return preview.select("file_name", "record_no", "line_no", "delimiter", "raw_text")


def dry_run_load(lines: DataFrame, max_records: int) -> DataFrame:
    """Return the parse outcome and typed fields of each file's first records without loading them."""
    typed = with_typed_fields(parse_lines(get_first_records(lines, max_records)))
    return typed.select("file_name", "record_no", "outcome", *SALE_COLUMNS)


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each accepted file, with present and missing value counts."""
    is_record = "outcome IN ('loaded', 'bad_number')"
    type_ranks = {
        name: F.when(F.expr(f"NOT {is_record} OR {name} IS NULL"), None)
        .when(
            matches_fully(F.col(name), _NUMBER_PATTERN),
            F.expr(f"IF(contains({name}, '.'), 2, 1)"),
        )
        .otherwise(3)
        for name in SALE_COLUMNS
    }
    column_stats_sql = ", ".join(
        f"struct('{f.heading}' AS column_name, max({f.column}) AS width, count({f.column}) AS n_present)"
        for f in SALE_FIELDS
    )
    file_stats = (
        parsed.filter("is_accepted")
        .withColumns(type_ranks)
        .groupBy("file_name")
        .agg(
            F.expr(f"count_if({is_record}) AS n_records"),
            F.expr(f"array({column_stats_sql}) AS columns"),
        )
    )
    return file_stats.selectExpr(
        "file_name", "n_records", "inline(columns)"
    ).selectExpr(
        "file_name",
        "column_name",
        "array('empty', 'integer', 'decimal', 'text')[coalesce(width, 0)] AS inferred_type",
        "n_present",
        "n_records - n_present AS n_missing",
    )
