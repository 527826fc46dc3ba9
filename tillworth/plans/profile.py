"""Transaction log profiling: summary statistics, data quality checks and approximate metrics for dashboards."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators import sketches
from tillworth.operators.distributions import count_missing_values
from tillworth.operators.joins import union_by_name
from tillworth.operators.profile import (
    customer_totals,
    log_overview,
    product_totals,
    rank_order_types,
    rank_products,
    rank_skus,
)
from tillworth.operators.validation import summarise_checks, find_invalid_lines
from tillworth.plans.inputs import read_purchases
from tillworth.schemas import LOG, REQUESTS
from tillworth.sources.output import Output, run_concurrently
from tillworth.sources.scratch import materialize
from tillworth.sources.tables import read_log, read_table


def write_profile(log: DataFrame, out: Output) -> DataFrame:
    """Write the overview and three rankings using two scans of the log, and return the overview."""

    def write_reports(
        totals: DataFrame, **report_builders: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        materialized_totals = materialize(totals)

        def write_report(name: str) -> DataFrame:
            return out.write(name, report_builders[name](materialized_totals))

        return run_concurrently(
            out.spark, *(partial(write_report, name) for name in report_builders)
        )

    (overview, _), _ = run_concurrently(
        out.spark,
        partial(
            write_reports,
            customer_totals(log),
            sales_profile=log_overview,
            order_type_mix=rank_order_types,
        ),
        partial(
            write_reports,
            product_totals(log),
            top_skus=rank_skus,
            top_products=rank_products,
        ),
    )
    return overview


def sales_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the log's line count, customer count and date range, along with the sales rankings."""
    out = Output(spark, output)
    return write_profile(read_log(spark, source), out)


def top_skus(spark: SparkSession, source: str) -> DataFrame:
    """Rank all SKUs by transaction count, with their descriptions."""
    return rank_skus(materialize(product_totals(read_log(spark, source))))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Rank all product lines by transaction count and by revenue."""
    return rank_products(read_log(spark, source))


def order_type_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count customers and lines per order type."""
    return rank_order_types(customer_totals(read_log(spark, source)))


def profile_missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Count missing and non-missing values per column in the log and the valuation requests."""
    tables = {
        LOG.name: read_log(spark, source),
        REQUESTS.name: read_table(spark, source, REQUESTS),
    }
    return union_by_name(
        *(
            count_missing_values(df).selectExpr(f"'{name}' AS table_name", "*")
            for name, df in tables.items()
        )
    )


def log_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count failures per data quality check, and write each invalid line's ID with the checks it failed."""
    out = Output(spark, output)
    log = read_log(spark, source)
    failures = out.write("failing_lines", find_invalid_lines(log))
    return out.write("log_validation", summarise_checks(failures, log.count()))


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customer counts by month, by order type, by both and overall."""
    return sketches.active_customers(read_purchases(spark, source).lines)


def approx_cart_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each month's quartiles of spend per purchase period."""
    return sketches.cart_quartiles(read_purchases(spark, source).periods())


def approx_frequent_skus(spark: SparkSession, source: str) -> DataFrame:
    """Find SKUs that appear in at least 0.5% of lines, with approximate counts."""
    return sketches.find_frequent_skus(read_log(spark, source))
