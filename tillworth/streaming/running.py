"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworth.sources.output import Output
from tillworth.sources.scratch import scratch_scope
from tillworth.sources.stored import KeyedTable, StoredTable

# These streams never expire state, so use RocksDB to keep it on disk rather than on the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out: Output,
    trigger_interval: str | None,
) -> None:
    """Run a streaming query, passing each micro-batch's new or updated rows to ``process_batch``.

    Without ``trigger_interval``, the query processes all available data and returns. With an interval such as
    '5 minutes', it runs until stopped. Spark may replay the last batch after a restart, so ``process_batch``
    must be idempotent.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", out.path("checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(out.spark):
        query = writer.foreachBatch(process_in_scratch_scope).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(table: KeyedTable | StoredTable, batch_id: int) -> bool:
    """Return whether the ``batch`` recorded in the table's commit metadata is ``batch_id`` or later."""
    return table.latest.notes.get("batch", -1) >= batch_id
