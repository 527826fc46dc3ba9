"""Customer samples, extracts and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.history import PERIOD_KEY
from tillworth.operators.lifetimes import spend_aggregates
from tillworth.operators.sampling import (
    distinct_customers,
    sample_customer_lines,
    sample_rows,
    with_training_flag,
)
from tillworth.plans.inputs import read_purchases
from tillworth.settings import DEFAULTS, Settings
from tillworth.sources.output import Output
from tillworth.sources.tables import read_log


def sample_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, size: int = 5000
) -> DataFrame:
    """Draw a fixed-size uniform sample of customers, regardless of purchase volume."""
    return sample_rows(
        distinct_customers(read_log(spark, source)), ["cust_key"], size, settings.seed
    )


def customer_sample_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    size: int = 30_000,
) -> DataFrame:
    """Write all transaction lines for a fixed-size sample of customers."""
    out = Output(spark, output)
    return out.write(
        "customer_sample_lines",
        sample_customer_lines(read_log(spark, source), size, settings.seed),
    )


def get_first_customers(
    spark: SparkSession, source: str, size: int = 1000
) -> DataFrame:
    """Return a deterministic extract of the customers with the lowest keys, with their spend aggregates."""
    spend = (
        read_purchases(spark, source)
        .periods()
        .groupBy("cust_key")
        .agg(*spend_aggregates())
    )
    first_customers = spend.orderBy("cust_key").limit(size)
    return first_customers.selectExpr(
        "cust_key",
        "row_number() OVER (ORDER BY cust_key) AS row_no",
        "* EXCEPT (cust_key)",
    )


def train_test_split(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the purchase periods into training and holdout sets by an exact fraction, and write both."""
    out = Output(spark, output)
    periods = read_purchases(spark, source).periods().drop("num_sku")
    split = with_training_flag(
        periods, PERIOD_KEY, settings.train_fraction, settings.seed
    )
    written = out.write_all(
        training=split.filter("is_train"), holdout=split.filter("NOT is_train")
    )
    return written["training"].unionByName(written["holdout"])
