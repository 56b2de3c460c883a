"""Helpers for exercising the library's large-data code paths with small test datasets."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

_SMALL_LIMITS = {
    "deedmart.operators.skew.MIN_HOT_ROWS": 2,
    "deedmart.operators.skew.MIN_BROADCAST_BYTES": -1,
    "deedmart.operators.numbering.MAX_BROADCAST_BLOCKS": 4,
    "deedmart.operators.quantiles.VALUES_PER_TASK": 20,
    "deedmart.storage.commits.RANGE_BYTES": 4_000,
    "deedmart.analytics.ownership.RUN_BITS": 7,
    "deedmart.analytics.comparables.RUN_BITS": 9,
}


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins and lower thresholds so that a few rows trigger skew handling."""
    with pytest.MonkeyPatch.context() as patch, with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        for name, value in _SMALL_LIMITS.items():
            patch.setattr(name, value)
        yield
