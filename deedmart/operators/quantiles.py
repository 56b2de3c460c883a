"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds an entire group in one task's memory. This module instead counts each
distinct value and derives its ranks from a cumulative sum of the counts. A group with too many distinct
values for one task is range-partitioned, and the range totals determine each range's starting rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from deedmart.storage.scratch import materialize

# Approximate maximum number of distinct values per group that a single task sorts.
VALUES_PER_TASK = 2_000_000


class Distribution:
    """Per-group distribution of a column's non-null values. Nulls in ``group_cols`` form their own groups.

    The input is scanned once, eagerly.

    Attributes:
        counts: One materialized row per group and distinct value, with its count (``copies``) and sums of ``summed``.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        value_col: str,
        summed: Sequence[str] = (),
    ) -> None:
        self.group = list(group_cols)
        self.value = value_col
        by_value = df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col)
        self.counts = materialize(
            by_value.agg(
                count("*").alias("copies"), *[F.sum(c).alias(c) for c in summed]
            )
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each group's ``value_count`` and a column per entry in ``probabilities``, e.g. ``{"median": 0.5}``.

        Quantiles are interpolated linearly at position ``p * (n - 1)``. Decimal inputs give exact decimal results
        for probabilities with up to six decimal places.
        """
        value = col(self.value)
        positions = {
            name: _position(probability) for name, probability in probabilities.items()
        }

        def interpolate(
            lower_rank: Column, upper_rank: Column, fraction: Column
        ) -> Column:
            low, high = (
                F.max(when(_contains_rank(rank), value))
                for rank in (lower_rank, upper_rank)
            )
            return low + (high - low) * fraction

        predicate = reduce(
            or_,
            (
                _contains_rank(lower) | _contains_rank(upper)
                for lower, upper, _ in positions.values()
            ),
        )
        return (
            self._ranked(predicate)
            .groupBy(*self.group, "value_count")
            .agg(
                *[
                    interpolate(*position).alias(name)
                    for name, position in positions.items()
                ]
            )
        )

    def tiles(self, num_tiles: int) -> DataFrame:
        """Split each group's sorted values into tiles, assigning rank r of n to tile ``num_tiles * r // n + 1``.

        Returns the group columns, each distinct value, its ``tile`` and its count in that tile (``copies``).
        A value that spans a tile boundary appears once in each tile.
        """

        def get_tile(rank: str) -> Column:
            return expr(f"cast({num_tiles} * ({rank}) div value_count + 1 as int)")

        def get_tile_start(tile: str) -> Column:
            return expr(
                f"((({tile}) - 1) * value_count + {num_tiles - 1}) div {num_tiles}"
            )

        spanned_tiles = sequence(
            get_tile("first_rank"), get_tile("first_rank + copies - 1")
        )
        start = greatest("first_rank", get_tile_start("tile"))
        end = least(col("first_rank") + col("copies"), get_tile_start("tile + 1"))
        return (
            self._ranked(lit(True))
            .withColumn("tile", explode(spanned_tiles))
            .select(*self.group, self.value, "tile", (end - start).alias("copies"))
            .filter(col("copies") > 0)
        )

    def _ranked(self, predicate: Column) -> DataFrame:
        """Return the matching distinct values with their zero-based ``first_rank`` and the group's ``value_count``.

        ``predicate`` is a filter on those two columns and ``copies``. It is applied to whole ranges first, so
        non-matching ranges are pruned before their values are sorted.
        """
        max_distinct, total_distinct = (
            self.counts.groupBy(*self.group)
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        if (max_distinct or 0) <= VALUES_PER_TASK:
            return _with_ranks(self.counts, self.group, self.value).filter(predicate)

        # Range boundaries are sampled and can change on recomputation, so materialize the ranges before using them.
        partitioned = self.counts.repartitionByRange(
            total_distinct // VALUES_PER_TASK + 1, *self.group, self.value
        )
        partitioned = materialize(
            partitioned.select(
                *self.group, self.value, "copies", spark_partition_id().alias("_range")
            )
        )
        range_key = struct(*self.group, "_range").alias("_piece")
        totals = partitioned.groupBy(*self.group, "_range").agg(
            F.sum("copies").alias("copies")
        )
        range_starts = (
            _with_ranks(totals, self.group, "_range")
            .filter(predicate)
            .select(range_key, "first_rank", "value_count")
        )
        rank_in_range = F.sum("copies").over(
            Window.partitionBy("_piece").orderBy(self.value)
        ) - col("copies")
        joined = partitioned.select("*", range_key).join(
            materialize(range_starts), "_piece"
        )
        return joined.withColumn(
            "first_rank", col("first_rank") + rank_in_range
        ).filter(predicate)


def _with_ranks(
    counts: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order_by)
    running_total = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {"first_rank": running_total - col("copies"), "value_count": group_total}
    )


def _position(probability: float) -> tuple[Column, Column, Column]:
    """Return the floor, ceiling and fractional part of the rank ``probability * (n - 1)``."""
    numerator, denominator = Decimal(str(probability)).as_integer_ratio()
    scaled = f"(value_count - 1) * {numerator}"
    return (
        expr(f"{scaled} div {denominator}"),
        expr(f"({scaled} + {denominator - 1}) div {denominator}"),
        expr(f"cast({scaled} % {denominator} / {denominator} as decimal(7,6))"),
    )


def _contains_rank(rank: Column) -> Column:
    return (col("first_rank") <= rank) & (rank < col("first_rank") + col("copies"))
