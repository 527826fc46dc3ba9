"""CLV estimates for hypothetical customers submitted by planners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.operators.valuation import hypothetical_customer_value
from tillworth.schemas import REQUESTS
from tillworth.settings import Rules
from tillworth.sources.output import Output
from tillworth.sources.stored import StoredTable
from tillworth.sources.tables import read_table


def compute_discounted_clv(spark: SparkSession, source: str) -> DataFrame:
    """Compute each request's discounted CLV using both the original and corrected formulas."""
    estimates = read_table(spark, source, REQUESTS).select(
        "request_id",
        hypothetical_customer_value(Rules.ORIGINAL).alias("clv_hat"),
        hypothetical_customer_value(Rules.CORRECTED).alias("clv_corrected"),
    )
    return estimates.distinct()


def append_estimates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append CLV estimates for new request batches, without deduplicating, and return totals per batch.

    Each batch is one partition of the estimates table. Existing batches are skipped, so the job is idempotent.
    """
    table = StoredTable(spark, Output(spark, output, resume=True).path("estimates"))
    stored_batches = [int(name) for name in table.latest.parts]
    new_requests = read_table(spark, source, REQUESTS).filter(
        ~F.col("batch_no").isin(stored_batches)
    )
    table.put_each(
        F.col("batch_no"),
        new_requests.withColumn("clv_hat", hypothetical_customer_value(Rules.ORIGINAL)),
    )
    batches = table.read().groupBy("batch_no")
    totals = batches.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(clv_hat) AS n_valued"),
        F.expr("sum(clv_hat) AS total_clv"),
    )
    # The unpartitioned window is safe because there is only one row per batch.
    return totals.selectExpr("*", "sum(n_rows) OVER (ORDER BY batch_no) AS rows_so_far")
