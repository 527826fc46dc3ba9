"""A SparkSession tuned for these jobs. The jobs also run on any other session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Recording the Python call site of every column operation makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs dozens of small plans, many of them repeatedly; the default codegen cache holds only 100 stages.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillworth") -> SparkSession:
    """Return the active session, or create one with the recommended configuration.

    Settings from ``spark-submit`` or ``spark-defaults.conf`` take precedence over the recommended values.
    """
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    # SparkConf only loads the submitted settings once Python is connected to the JVM.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in RECOMMENDED_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
