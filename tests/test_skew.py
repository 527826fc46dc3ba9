"""Data skew tests: a hot key with 90% of the rows must not end up in a single task or file."""

import pytest
from pyspark.sql import functions as F

from tillworth.operators.history import Purchases, build_line_history
from tillworth.operators.joins import attach_lookup
from tillworth.operators.ranking import with_preceding_weight
from tillworth.sources.stored import StoredTable

pytestmark = pytest.mark.usefixtures("cluster_like")

ROWS = 40_000


@pytest.fixture
def log(spark):
    """Yield a skewed log in which 90% of the lines share the same customer, SKU and date."""
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    yield spark.range(ROWS, numPartitions=16).selectExpr(
        "id * id AS line_id",
        "IF(id % 10 = 0, id, -1) AS cust_key",
        "IF(id % 10 = 0, 20170201, 20170101) AS dt_key",
        "string(cust_key) AS sku",
        "CAST(1 AS decimal(18,2)) AS gross",
    )
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def _max_partition_share(df, partition_col):
    pdf = df.withColumn("place", partition_col).toPandas()
    assert len(pdf) == ROWS
    return pdf.place.value_counts(normalize=True).max()


def test_line_history_avoids_skew(log):
    assert (
        _max_partition_share(build_line_history(Purchases(log)), F.spark_partition_id())
        < 0.25
    )


def test_non_broadcast_lookup_join_avoids_skew(log):
    joined_df = attach_lookup(
        log, log.groupBy("sku").count(), "sku", spread_by="line_id", broadcast_bytes=0
    )
    assert _max_partition_share(joined_df, F.spark_partition_id()) < 0.25


def test_grouped_running_totals_avoid_skew(log):
    assert (
        _max_partition_share(
            with_preceding_weight(log, "dt_key", "line_id", "gross"),
            F.spark_partition_id(),
        )
        < 0.25
    )


def test_partitioned_write_avoids_skew(spark, log, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.put_each(F.col("dt_key"), log)
    assert _max_partition_share(table.read(), F.input_file_name()) < 0.25
