"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.segments import cluster_centres, cluster_customers, rfm_scores
from tillworth.plans.lifetimes import customer_lifetime_corrected
from tillworth.settings import DEFAULTS, Settings
from tillworth.sources.output import Output


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return rfm_scores(customer_lifetime_corrected(spark, source))


def customer_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers with k-means, and write the assignments along with each cluster's centroid and size."""
    out = Output(spark, output)
    clustered = cluster_customers(
        customer_lifetime_corrected(spark, source), clusters, settings.seed
    )
    written = out.write_all(
        customer_clusters=clustered, cluster_centres=cluster_centres(clustered)
    )
    return written["customer_clusters"]
