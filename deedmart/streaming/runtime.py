"""Helpers for reading streams and for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedmart.feeds import Feed, to_ddl
from deedmart.sources.extract import Extract
from deedmart.storage.lake import Lake
from deedmart.warehouse.cleaning import get_invalid_updates

# Limits the micro-batch size when processing a backlog, which also bounds the work lost if a query stops.
MAX_BATCH_BYTES = 64 * 2**30

# State is unbounded without a watermark, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def stream_table(extract: Extract, table_name: str, schema: str) -> DataFrame:
    """Read an extract table as a stream. If it is a directory, files added later are picked up as new rows."""
    # The file source only accepts a single file if its path is a glob pattern.
    pattern = f"{extract.folder}/{{{table_name}.parquet}}"
    return (
        extract.spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(pattern)
    )


def stream_updates(extract: Extract, feed: Feed) -> DataFrame:
    """Read a feed's incremental updates as a stream."""
    return stream_table(extract, feed.updates_table, to_ddl(feed.update_fields))


def start(
    lake: Lake, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint ``name`` in the lake.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it stops after
    processing all available data.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _use_state_store_defaults(lake.spark):
        return triggered_writer.option(
            "checkpointLocation", lake.path("checkpoints", name)
        ).start()


def start_quarantine(
    lake: Lake, name: str, updates: DataFrame, feed: Feed, interval: str | None
) -> StreamingQuery:
    """Start a query that appends invalid updates to the quarantine table ``name``."""
    writer = (
        get_invalid_updates(updates, feed)
        .writeStream.format("parquet")
        .option("path", lake.path("quarantine", name))
    )
    return start(lake, f"{name}_quarantine", writer, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query only needs them at startup, when it copies the session config."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
