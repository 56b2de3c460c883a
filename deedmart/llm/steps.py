"""Shared helpers for multi-shuffle operators: unique row keys, group salting and intermediate data cleanup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from deedmart.llm.expressions import text_or_empty
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
)

# Start of the key range reserved for rows whose id can't be used as a unique key.
FIRST_SYNTHETIC_KEY = 2**62

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def assign_unique_keys(docs: DataFrame) -> DataFrame:
    """Return a unique ``key``, ``doc_id``, non-null ``text`` and the original ``row`` struct for each input row.

    The key defaults to the id. Rows whose id is null, duplicated or at least 2**62 get synthetic keys above all other
    keys, and are materialized so the keys stay stable if a task is recomputed. Other rows' text is not moved.
    """
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    is_invalid = (
        (col("count") > 1)
        | col("doc_id").isNull()
        | (col("doc_id") >= FIRST_SYNTHETIC_KEY)
    )
    invalid_ids, n_invalid = materialize_with_count(
        rows.groupBy("doc_id").count().filter(is_invalid)
    )
    result = rows.withColumn("key", col("doc_id"))
    if n_invalid:
        joined = rows.join(
            invalid_ids.toDF("unfit_id", "count"),
            col("doc_id").eqNullSafe(col("unfit_id")),
            "left",
        )
        synthetic_key = monotonically_increasing_id() + FIRST_SYNTHETIC_KEY
        rekeyed = materialize(
            joined.filter("count is not null").select(
                "doc_id", "row", synthetic_key.alias("key")
            )
        )
        result = (
            joined.filter("count is null")
            .select("doc_id", "row", col("doc_id").alias("key"))
            .union(rekeyed)
        )
    return result.withColumn("text", col("row.text")).withColumn(
        "text", text_or_empty()
    )


def salt_groups(
    df: DataFrame,
    group_key: str,
    target_size: int,
    spread_by: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Salt each group by a hash of ``spread_by`` into slices with a total ``weight`` of about ``target_size``.

    Adds ``slice`` (the salt value) and ``crowded`` (whether the group is large enough to need multiple slices).
    """
    slice_counts = df.groupBy(group_key).agg(
        ceil(F.sum(lit(weight)) / target_size).alias("slices")
    )
    joined = lookup_join(
        df,
        materialize(slice_counts.filter("slices > 1")),
        [group_key],
        spread_by=spread_by,
    )
    salt = pmod(xxhash64(spread_by), coalesce("slices", lit(1)))
    return joined.withColumns(
        {"slice": salt, "crowded": col("slices").isNotNull()}
    ).drop("slices")


def run_with_shuffle_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a sequence of materialized steps and retain only the final result.

    Shuffle files are deleted as soon as each step is materialized, without waiting for JVM garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_and_clean_up(spark, compute)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
