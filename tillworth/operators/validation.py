"""Data quality checks for sales log issues that distort customer value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.functions.calendar import is_valid_date_key
from tillworth.functions.money import total_or_zero
from tillworth.operators.joins import attach_lookup
from tillworth.schemas import SALE_COLUMNS

CHECKS = (
    "missing_customer",
    "missing_date",
    "impossible_date",
    "missing_gross",
    "negative_gross",
    "repeated_line",
    "ambiguous_sku",
)


def find_invalid_lines(log: DataFrame) -> DataFrame:
    """Return the ``line_id`` of every invalid line, with the names of its failed ``checks``.

    A line is a duplicate (``repeated_line``) if a line with a lower id matches it in all other columns. A SKU
    is ambiguous if it has more than one distinct product description.
    """
    ambiguous_skus = (
        log.dropna(subset=["sku", "product_desc"])
        .groupBy("sku")
        .agg(F.expr("count(DISTINCT product_desc) > 1 AS ambiguous_sku"))
        .filter("ambiguous_sku")
    )
    # Detect duplicates with a 128-bit hash. Spark's hash skips nulls, so each column's null flag is hashed too.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in SALE_COLUMNS)
    lines = log.selectExpr(
        "*",
        f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs})) AS content",
    )
    duplicates = (
        lines.groupBy("content")
        .agg(F.expr("IF(count(*) > 1, min(line_id), NULL) AS original"))
        .dropna()
    )
    flagged = (
        attach_lookup(lines, ambiguous_skus, "sku", spread_by="line_id")
        .transform(attach_lookup, duplicates, "content", spread_by="line_id")
        .withColumns(
            {
                "missing_customer": F.isnull("cust_key"),
                "missing_date": F.isnull("dt_key"),
                "impossible_date": ~is_valid_date_key(),
                "missing_gross": F.isnull("gross"),
                "negative_gross": F.expr("gross < 0"),
                "repeated_line": F.expr("line_id > original"),
            }
        )
    )
    failed_checks = ", ".join(f"IF({check}, '{check}', NULL)" for check in CHECKS)
    return flagged.filter(" OR ".join(CHECKS)).selectExpr(
        "line_id", f"array_compact(array({failed_checks})) AS checks"
    )


def summarise_checks(failures: DataFrame, n_lines: int) -> DataFrame:
    """Return each check's failure count, its share of the log's ``n_lines``, and the first failing line id."""
    check_structs = ", ".join(
        f"""struct('{check}' AS check_name, count_if(array_contains(checks, '{check}')) AS n_lines,
                   min(IF(array_contains(checks, '{check}'), line_id, NULL)) AS first_line_id)"""
        for check in CHECKS
    )
    return failures.selectExpr(f"inline(array({check_structs}))").selectExpr(
        "check_name",
        "n_lines",
        f"try_divide(n_lines, {n_lines}) AS share",
        "first_line_id",
    )


def left_out_lines(totals: DataFrame) -> DataFrame:
    """Return one row with the counts and revenue of the lines excluded from customer analysis.

    Expects period totals that include null keys.
    """
    conditions = {
        "n_lines": "true",
        "without_customer": "cust_key IS NULL",
        "without_date": "ymo IS NULL",
        "left_out": "cust_key IS NULL OR ymo IS NULL",
    }
    return totals.agg(
        *(
            F.expr(f"coalesce(sum(IF({condition}, num_sku, 0)), 0) AS {name}")
            for name, condition in conditions.items()
        ),
        total_or_zero(f"IF({conditions['left_out']}, gross, NULL)").alias(
            "left_out_gross"
        ),
    )
