"""Spark settings that bound task size and limit peak disk usage for large workloads."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from deedmart.session import create_local_df, get_shuffle_partitions

# Compressed input bytes per task. A task's sorts and hash tables need 10-20x this size.
TASK_BYTES = 16 * 2**20
# Shuffle partitions scale with input size up to this limit. Only the session config can exceed it.
MAX_PARTITIONS = 20_000

_CODEC_CONF = "spark.sql.parquet.compression.codec"
_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bulk_work(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily configure small tasks, stronger Parquet compression and shuffle file cleanup after each action.

    The shuffle partition count is increased if it is too low for ``input_bytes``. These settings do not affect
    results. Contexts may nest or overlap; the original settings are restored when the last one exits.
    """
    try:
        with _lock:
            _active_contexts[spark] += 1
            saved_settings = _original_settings.setdefault(spark, {})
            for key, value in _get_bulk_settings(spark, input_bytes).items():
                saved_settings.setdefault(key, spark.conf.get(key, None))
                spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def compute_bulk_summary(summary: DataFrame) -> DataFrame:
    """Eagerly collect a small summary into a local DataFrame, with task size bounded regardless of input size."""
    spark = summary.sparkSession
    leaf_nodes = summary._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    ]
    unknown_size = spark._jconf.defaultSizeInBytes()
    with bulk_work(spark, sum(size for size in sizes if size != unknown_size)):
        return create_local_df(spark, summary.collect(), summary.schema)


def _get_bulk_settings(spark: SparkSession, input_bytes: int) -> dict[str, str | int]:
    """Return the config overrides for bulk work, preserving smaller task sizes and any non-default codec."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        key: min(parse_bytes(spark.conf.get(key, str(TASK_BYTES))), TASK_BYTES)
        for key in _TASK_SIZE_CONFS
    }
    num_partitions = min(2 * input_bytes // TASK_BYTES, MAX_PARTITIONS)
    if num_partitions > int(
        spark.conf.get(_PARTITIONS_CONF, None) or get_shuffle_partitions(spark)
    ):
        settings[_PARTITIONS_CONF] = num_partitions
    if spark.conf.get(_CODEC_CONF) == "snappy":
        settings[_CODEC_CONF] = "zstd"
    return settings | {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
