"""Bloom filtering to separate possible join matches from definite non-matches without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

# Caps the Bloom filter at 32 MB. The false positive rate rises with the number of keys.
MAX_BITS = 2**28
_WORDS_PER_ROW = 16


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely isn't (null-safe).

    Each key is hashed to one bit in a bitmap of about ``num_bits`` bits, and only the bitmap is broadcast.
    """
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    bit_idx = (
        pmod(key_hash, lit(min(max(num_bits, 1), MAX_BITS))).cast("int").alias("_bit")
    )
    row_idx = expr(f"_bit div {64 * _WORDS_PER_ROW}").alias("_row")
    word_idx = shiftright("_bit", 6) % _WORDS_PER_ROW
    mask = expr("shiftleft(1L, _bit % 64)")
    words = array(
        *[bit_or(when(word_idx == i, mask).otherwise(0)) for i in range(_WORDS_PER_ROW)]
    )
    grouped_bits = (
        keys_df.select(bit_idx)
        .distinct()
        .select("_bit", row_idx)
        .repartition("_row")
        .groupBy("_row")
    )
    joined = (
        df.select("*", bit_idx)
        .select("*", row_idx)
        .join(broadcast(grouped_bits.agg(words.alias("_words"))), "_row", "left")
    )
    might_match = coalesce(col("_words")[word_idx], lit(0)).bitwiseAND(mask) != 0
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
