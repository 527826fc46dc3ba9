"""Transaction log profiling: size, date range, best sellers and order types. No lines are filtered out.

All four reports are derived from two aggregates of the log, ``product_totals`` and ``customer_totals``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.calendar import date_from_key
from tillworth.functions.money import total
from tillworth.operators.joins import attach_lookup
from tillworth.operators.ranking import with_row_number


def product_totals(log: DataFrame) -> DataFrame:
    """Return the transaction count and revenue per SKU and description."""
    return log.groupBy("sku", "product_desc").agg(
        F.expr("sum(tns_count) AS tns_count"), total().alias("gross")
    )


def customer_totals(log: DataFrame) -> DataFrame:
    """Return the line count, dated line count and date range per customer and order type."""
    return (
        log.withColumn("sale_date", date_from_key())
        .groupBy("cust_key", "order_type")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(sale_date) AS n_dated"),
            F.expr("min(sale_date) AS first_date"),
            F.expr("max(sale_date) AS last_date"),
        )
    )


def log_overview(totals: DataFrame) -> DataFrame:
    """Summarise ``customer_totals`` in one row of line counts, customer count and date range.

    Null customer keys count as a single customer.
    """
    customers = totals.groupBy("cust_key").agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_dated) AS n_dated"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
    )
    return customers.selectExpr(
        "coalesce(sum(n_lines), 0) AS n_lines",
        "count(*) AS customers",
        "format_number(count(*), 0) AS customers_text",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "coalesce(sum(n_lines - n_dated), 0) AS undated_lines",
    )


def rank_skus(described: DataFrame) -> DataFrame:
    """Rank the SKUs in ``product_totals`` by transaction count.

    Returns one row per SKU and description, each with the SKU's overall count and rank.
    """
    totals = described.groupBy("sku").agg(F.expr("sum(tns_count) AS tns_count"))
    ranked = with_row_number(totals, _descending_order("tns_count", "sku"), "sku_rank")
    return attach_lookup(
        described.select("sku", "product_desc"), ranked, "sku", spread_by="product_desc"
    )


def rank_products(sales: DataFrame) -> DataFrame:
    """Rank product lines by transaction count and by revenue. Accepts the log or its ``product_totals``."""
    totals = sales.groupBy("product_desc").agg(
        F.expr("sum(tns_count) AS tns_count"), total().alias("gross")
    )
    ranked_by_count = with_row_number(
        totals, _descending_order("tns_count", "product_desc"), "count_rank"
    )
    return with_row_number(
        ranked_by_count, _descending_order("gross", "product_desc"), "revenue_rank"
    )


def rank_order_types(pairs: DataFrame) -> DataFrame:
    """Rank the order types in ``customer_totals`` by customer count. A customer can count under several types."""
    type_totals = pairs.groupBy("order_type").agg(
        F.expr("count(*) AS ncust"), F.expr("sum(n_lines) AS n_lines")
    )
    return with_row_number(
        type_totals, _descending_order("ncust", "order_type"), "type_rank"
    )


def _descending_order(metric_col: str, tiebreak_col: str) -> list[Column]:
    return [F.desc_nulls_last(metric_col), F.asc_nulls_last(tiebreak_col)]
