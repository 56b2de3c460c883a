"""Lag, lead and as-of join operators that avoid shuffling all of a key's rows to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from deedmart.operators.skew import lookup_join


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    offsets: Mapping[str, int],
    buckets: Sequence[Column] = (),
) -> DataFrame:
    """Add a column for each entry in ``offsets``, holding the ``value`` at that row offset within the same key.

    ``order_by`` must be unique within a key and ``value`` must be non-null; wrap nullable values in a struct.

    ``buckets`` splits each key's rows into contiguous ranges, from coarsest to finest. Offsets are first resolved
    within the finest buckets. Only each bucket's boundary rows are then windowed with those of other buckets, one
    level at a time, so a window partition holds at most one finest bucket or its child buckets' boundary rows.
    Each level costs a shuffle; without ``buckets`` this is a plain ``lag`` and ``lead``.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    df = df.withColumns(
        {"_value": value, "_at_end": lit(True), **dict.fromkeys(offsets, lit(None))}
    )
    for depth in range(len(buckets), -1, -1):
        interior_row_salt = (
            [when(~col("_at_end"), xxhash64(*order_by))] if depth < len(buckets) else []
        )
        window = Window.partitionBy(
            *keys, *buckets[:depth], *interior_row_salt
        ).orderBy(*order_by)
        shifted_cols = {
            name: coalesce(name, lead("_value", offset).over(window))
            for name, offset in offsets.items()
        }
        is_boundary = (
            lag("_at_end", max_offset).over(window).isNull()
            | lead("_at_end", max_offset).over(window).isNull()
        )
        df = df.withColumns({**shifted_cols, "_at_end": col("_at_end") & is_boundary})
    return df.drop("_value", "_at_end")


def join_as_of_day(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day_col: str,
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add a ``version`` struct holding the latest row of ``versions`` with the same key, on or before each row's day.

    ``versions`` must have at most one row per ``key`` and ``day_col``. Null keys never match. Each distinct key and
    day is resolved once, so a key's window size is bounded by the number of days rather than its row count.
    """
    version_struct = struct(
        *[name for name in versions.columns if name not in (key, day_col)]
    )
    timeline = (
        df.select(key, day_col, lit(True).alias("_asked"))
        .distinct()
        .unionByName(
            versions.select(key, day_col, version_struct.alias("version")),
            allowMissingColumns=True,
        )
        .filter(col(key).isNotNull())
    )
    effective_version = last("version", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(day_col)
    )
    lookup = timeline.withColumn("version", effective_version).filter(
        col("_asked") & col("version").isNotNull()
    )
    return lookup_join(
        df,
        lookup.drop("_asked"),
        [key, day_col],
        spread_by=spread_by,
        key_source=key_source,
    )
