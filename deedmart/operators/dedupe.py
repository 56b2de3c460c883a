"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key according to ``order_by``, with a 1-based rank in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle, so each input partition shuffles at most
    ``limit`` rows per key, regardless of skew. Null keys are grouped together.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null keys are grouped together."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched record per key, breaking ties by highest ``update_id``."""
    return first_per_key(df, keys, [desc("fetched_at"), desc("update_id")])
