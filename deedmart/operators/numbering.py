"""Consecutive row numbering without a global sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from deedmart.session import create_local_df, get_shuffle_partitions
from deedmart.storage.scratch import materialize

# Positions that differ only in their low-order bits form a block, which is numbered by a single task.
MIN_BLOCK_BITS = 14

# Block size scales with the task count, so a task aggregates about this many positions per block even if scattered.
POSITIONS_PER_TASK = 256

# Maximum number of block sizes to collect and broadcast, at 16 bytes each.
MAX_BROADCAST_BLOCKS = 100_000


def number_rows(
    df: DataFrame,
    position_col: str,
    output_col: str,
    start: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ordered by ``position_col``.

    ``position_col`` must be a non-null integer column. It may have gaps, and a few duplicates per value if the
    ``ties`` columns break the ties. Positions are counted eagerly, in a separate pass.
    """
    return BlockOffsets(df, position_col).number(df, output_col, start, ties)


def compute_group_offsets(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each distinct ``key`` (any sortable type) and, in ``output_col``, the count of rows with a smaller key."""
    sizes = materialize(df.groupBy(key).agg(F.count("*").alias("_size")))
    # These IDs increase with the key but depend on the sort's partition boundaries, so materialize them before use.
    indexed = materialize(
        sizes.orderBy(key).select(
            monotonically_increasing_id().alias("_block"), "_size", key
        )
    )
    return _with_offsets(indexed)[0].select(key, col("_offset").alias(output_col))


def rank_totals(
    totals: DataFrame, position_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Like :func:`number_rows`, for an aggregate with unique positions. A small aggregate is evaluated only once."""
    sizes = totals.select(
        col(position_col).cast("bigint").alias("_block"), lit(1).alias("_size"), "*"
    )
    return _with_offsets(sizes)[0].select(
        *totals.columns, (col("_offset") + start).alias(output_col)
    )


def materialize_aggregate(totals: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse: as a local DataFrame if it is small, otherwise in scratch storage."""
    collected = totals.take(MAX_BROADCAST_BLOCKS + 1)
    is_small = len(collected) <= MAX_BROADCAST_BLOCKS
    return (
        create_local_df(totals.sparkSession, collected, totals.schema)
        if is_small
        else materialize(totals)
    )


def position_to_block(df: DataFrame, position_col: str) -> Column:
    """Map a position to the block ID used by :class:`BlockOffsets`."""
    bits = max(
        MIN_BLOCK_BITS,
        (POSITIONS_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length(),
    )
    return shiftright(col(position_col).cast("bigint"), bits)


class BlockOffsets:
    """The starting row offset of each block of positions in a DataFrame.

    A row's number is the total size of all preceding blocks plus its rank within its own block. Blocks depend
    only on the position values, not on partitioning, so a recomputed task produces the same numbers.

    Pass ``sizes`` to reuse existing row counts grouped by :func:`position_to_block`.
    """

    def __init__(
        self, df: DataFrame, position_col: str, sizes: DataFrame | None = None
    ) -> None:
        self._position = position_col
        self._block = position_to_block(df, position_col)
        sizes = df.groupBy(self._block).count() if sizes is None else sizes
        blocks, self.count = _with_offsets(sizes.toDF("_block", "_size"))
        self._blocks = broadcast(blocks) if blocks.isLocal() else blocks

    def number(
        self, df: DataFrame, output_col: str, start: int = 0, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``output_col`` with consecutive row numbers from ``start``."""
        return self._number(df, self._blocks, output_col, start, ties)

    def slice(self, df: DataFrame, output_col: str, skip: int, top: int) -> DataFrame:
        """Return ``top`` rows from offset ``skip``, with zero-based row numbers. Only their blocks are sorted."""
        overlapping = self._blocks.filter(
            (col("_offset") + col("_size") > skip) & (col("_offset") < skip + top)
        )
        return self._number(df, overlapping, output_col, 0, ()).filter(
            col(output_col).between(skip, skip + top - 1)
        )

    def _number(
        self,
        df: DataFrame,
        blocks: DataFrame,
        output_col: str,
        start: int,
        ties: Sequence[str],
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("_block").orderBy(self._position, *ties)
        )
        joined = df.withColumn("_block", self._block).join(
            blocks.drop("_size"), "_block"
        )
        return joined.withColumn(output_col, col("_offset") + rank + (start - 1)).drop(
            "_block", "_offset"
        )


def _with_offsets(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_offset``, the exclusive prefix sum of the block sizes, and return the result with the total size.

    Small inputs are summed on the driver. Larger inputs are recursively grouped into parent blocks.
    """
    collected = sorted(sizes.take(MAX_BROADCAST_BLOCKS + 1))
    if len(collected) <= MAX_BROADCAST_BLOCKS:
        *offsets, count = accumulate((size for _, size, *_ in collected), initial=0)
        rows = [
            (*block, offset) for block, offset in zip(collected, offsets, strict=True)
        ]
        return (
            create_local_df(
                sizes.sparkSession, rows, f"{sizes.schema.toDDL()}, _offset bigint"
            ),
            count,
        )

    parent_block = shiftright("_block", MIN_BLOCK_BITS)
    children = materialize(sizes).withColumns(
        {"_member": col("_block"), "_block": parent_block}
    )
    parents, count = _with_offsets(
        children.groupBy("_block").agg(F.sum("_size").alias("_size"))
    )
    offset_in_parent = F.sum("_size").over(
        Window.partitionBy("_block").orderBy("_member")
    ) - col("_size")
    parents = broadcast(parents) if parents.isLocal() else parents
    joined = children.join(parents.drop("_size"), "_block").withColumn(
        "_offset", col("_offset") + offset_in_parent
    )
    return (
        joined.select(col("_member").alias("_block"), *sizes.columns[1:], "_offset"),
        count,
    )
