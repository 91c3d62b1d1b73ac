"""Helpers for running streaming queries against a store, and shared message filters."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.sources.store import Store
from tremorlake.sources.updates import is_withdrawal

BatchHandler = Callable[[DataFrame, int], object]

# Defaults that the session can override: keep state on disk in RocksDB instead of on the executor
# heap, upload only each batch's changelog, and skip the lookups needed to count state rows.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONFIG_LOCK = threading.Lock()


def is_late() -> Column:
    """Return whether a message arrived over 24 hours after its event; null without an event time.

    Unlike a watermark, this depends only on the message and not on arrival order.
    """
    return col("received_at") > col("time") + expr("INTERVAL 24 HOURS")


def filter_on_time_reports(messages: DataFrame) -> DataFrame:
    """Filter out late messages, withdrawals and messages without an event time."""
    return messages.filter(~is_late() & ~is_withdrawal())


def create_foreach_batch_sink(
    df: DataFrame, batch_handler: BatchHandler
) -> DataStreamWriter:
    """Create a sink that passes each batch's new or changed rows and batch id to `batch_handler`.

    After a failure, the last batch is replayed with the same rows and batch id.
    """
    return df.writeStream.outputMode("update").foreachBatch(batch_handler)


def create_parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet sink whose metadata log gives readers exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", path)


def run_until_caught_up(store: Store, **sinks: DataStreamWriter) -> None:
    """Run a streaming query for each named sink until all available data is processed.

    Each query checkpoints to the store under its sink's name and resumes there on the next run.
    """
    queries = []
    try:
        with _use_state_store_config(store.spark):
            for name, sink in sinks.items():
                sink = sink.option(
                    "checkpointLocation", store.path(f"checkpoints/{name}")
                )
                queries.append(sink.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config on start."""
    with _CONFIG_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONFIG[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
