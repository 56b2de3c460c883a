"""Data skew handling: hot key detection, salted joins, and repartitioning for parallelism."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from deedmart.session import create_local_df, get_shuffle_partitions
from deedmart.storage.scratch import materialize, releasing_scratch

# A key with fewer rows than this is cheaper to process in one task than to salt.
MIN_HOT_ROWS = 50_000
SAMPLES_PER_HOT_KEY = 250
SLICES_PER_PARTITION = 4
CELLS_PER_PARTITION = 32

# Lookup joins clamp the session's broadcast threshold to these bounds, so a tiny table such as the class list is
# always broadcast, and one that could exceed a few hundred MB once decompressed never gets a broadcast hint.
MIN_BROADCAST_BYTES = 2**20
MAX_BROADCAST_BYTES = 32 * 2**20

# Spark's file splits are at least 4 MB, so with less than this per core most cores stay idle.
MIN_BYTES_PER_CORE = 2 * 2**20


class HotKeys:
    """Lazily detects the hot values of several keys of ``df`` in a single pass. Each key is a list of columns.

    A value is hot if it alone would fill a quarter of an average shuffle partition, so there are at most four
    per partition. Row counts are estimated from a random sample in which even the least frequent hot value
    appears hundreds of times. The estimate only affects partitioning, never query results.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]) -> None:
        self._rows = df
        self._keys = [tuple(key) for key in keys]

    def test(self, key: Sequence[str]) -> Column | None:
        """Return a predicate matching the hot values of ``key``, or None if there are none."""
        hot_hashes = self._fingerprints[tuple(key)]
        return xxhash64(*key).isin(hot_hashes) if hot_hashes else None

    @cached_property
    def _fingerprints(self) -> dict[tuple[str, ...], list[int]]:
        num_buckets = (
            get_shuffle_partitions(self._rows.sparkSession) * SLICES_PER_PARTITION
        )
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / MIN_HOT_ROWS)
        hashed_df = self._rows.select(
            array(*[xxhash64(*key) for key in self._keys]).alias("values")
        )
        sample_df = hashed_df.sample(fraction, seed=0).select(
            posexplode("values").alias("key", "value")
        )
        frequent_df = (
            sample_df.rollup("key", "value")
            .count()
            .filter(col("count") >= MIN_HOT_ROWS * fraction)
        )
        top_counts = (
            frequent_df.filter("key is not null")
            .orderBy(desc("count"))
            .take(len(self._keys) * (num_buckets + 1))
        )
        sample_size = top_counts[0]["count"] if top_counts else 0
        hot_hashes = {key: [] for key in self._keys}
        for key_index, value_hash, count in top_counts:
            if value_hash is not None and count >= sample_size / num_buckets:
                hot_hashes[self._keys[key_index]].append(value_hash)
        return hot_hashes


def build_hot_key_predicate(
    source: DataFrame | HotKeys, keys: Sequence[str]
) -> Column | None:
    """Return a predicate on ``keys`` matching the hot keys of ``source``, or None if there are none."""
    return (source if isinstance(source, HotKeys) else HotKeys(source, keys)).test(keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    key_source: DataFrame | HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` that has few rows per key.

    The lookup table is broadcast if its size on disk is within the broadcast threshold. Otherwise hot keys are
    salted, and only their lookup rows are replicated for each salt value. Spark's built-in skew handling
    isn't enough here: it skips joins where one side is aggregated by the join key.

    Args:
        how: ``left`` or ``inner``.
        spread_by: A column of ``df`` with high cardinality within each key. The salt is derived from it, so
            partitioning is deterministic across task retries.
        key_source: A cheaper DataFrame with about the same key distribution as ``df``, used to detect hot keys,
            or a :class:`HotKeys` instance shared by several lookups.
        nulls_match: Whether to compare join keys with null-safe equality.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how!r}")
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides of a lookup"
        )
    if _is_broadcastable(lookup_df):
        # Without the hint, adaptive execution may fall back to an unsalted shuffle join.
        lookup_df = broadcast(lookup_df)
    elif (
        is_hot := build_hot_key_predicate(
            df if key_source is None else key_source, keys
        )
    ) is not None:
        num_salts = when(
            is_hot, get_shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION
        ).otherwise(1)
        df = df.withColumn("_slice", pmod(F.hash(spread_by), num_salts))
        lookup_df = lookup_df.withColumn(
            "_slice", explode(sequence(lit(0), num_salts - 1))
        )
        keys = [*keys, "_slice"]
    joined_df = (
        null_safe_join(df, lookup_df, keys, how)
        if nulls_match
        else df.join(lookup_df, list(keys), how)
    )
    return joined_df.drop("_slice")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join on ``keys`` that may have duplicates on either or both sides. Each side is read twice.

    A key's load is its input row count plus its join output row count. A key that would fill a quarter of an average
    partition is salted over a 2D grid sized to its load: left rows are replicated across one grid row and right rows
    across one grid column, so each pair matches once. ``spread_by`` names each side's salt source column, which
    should have high cardinality within each key.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_buckets = num_partitions * SLICES_PER_PARTITION
    key_hash = xxhash64(*keys).alias("_key")
    keys_df = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    counts_df = keys_df.groupBy("_key").agg(
        count_if("is_left").alias("m"), count_if(~col("is_left")).alias("n")
    )
    with releasing_scratch():
        loads_df = materialize(
            counts_df.withColumn("load", expr("double(m) * n + m + n"))
        )
        total_load = loads_df.agg(F.sum("load")).first()[0] or 0.0
        hot_keys = loads_df.filter(col("load") * num_buckets >= total_load).collect()

    grids = []
    for key, left_count, right_count, load in hot_keys:
        num_cells = CELLS_PER_PARTITION * num_partitions * load / total_load
        height = max(
            1,
            round(
                min(
                    math.sqrt(num_cells * left_count / max(right_count, 1)),
                    num_cells,
                    left_count,
                )
            ),
        )
        grids.append((key, height, max(1, round(min(num_cells / height, right_count)))))
    grids_df = broadcast(
        create_local_df(
            left.sparkSession, grids, "_key bigint, _rows int, _columns int"
        )
    )

    def add_salt(
        df: DataFrame, source_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_grid_df = (
            df.select("*", key_hash)
            .join(grids_df, "_key", "left")
            .fillna(1, [salt_col, replica_col])
            .drop("_key")
        )
        replica_index = explode(sequence(lit(0), col(replica_col) - 1))
        salt_exprs = {
            salt_col: pmod(xxhash64(source_col), salt_col).cast("int"),
            replica_col: replica_index,
        }
        return with_grid_df.withColumns(salt_exprs).repartition(
            num_partitions, *keys, "_rows", "_columns"
        )

    left = add_salt(left, spread_by[0], "_rows", "_columns")
    right = add_salt(right, spread_by[1], "_columns", "_rows")
    return left.join(right, [*keys, "_rows", "_columns"]).drop("_rows", "_columns")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame by a unique ``key`` to parallelise costly work such as parsing compressed JSON.

    A DataFrame large enough for its input splits to keep the cores busy is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * MIN_BYTES_PER_CORE
        else df
    )


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= min(
        max(threshold, MIN_BROADCAST_BYTES), MAX_BROADCAST_BYTES
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, as printed by ``explain("cost")``. PySpark has no public API for it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
