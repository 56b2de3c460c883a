"""Rejected-row reporting and load reconciliation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
)

from deedmart.feeds import (
    CLASSES,
    PARCEL_COLUMN,
    PARCEL_FEEDS,
    POSITION_COLUMN,
    PROPERTIES,
    SALES,
    Feed,
)
from deedmart.functions.amounts import total
from deedmart.operators.frames import named, union_all
from deedmart.operators.skew import lookup_join
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize
from deedmart.warehouse.cleaning import (
    NOT_APPLICABLE,
    date_rejection_reason,
    deduplicate_records,
    has_invalid_code,
    filter_in_period,
)


def find_rejected_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the full raw rows that cleaning rejects, each with the first ``reason`` that applies.

    The reasons are ``bad_date``, ``too_early``, ``repeat`` and ``bad_code``. Duplicates (``repeat``) also get
    ``first_pos``, the position of the first in-period record with the same key.
    """
    duplicate_keys_df = _find_duplicate_keys(filter_in_period(raw_df, feed), feed)
    reason = coalesce(
        date_rejection_reason(feed),
        when(col(POSITION_COLUMN) > col("first_pos"), "repeat").when(
            has_invalid_code(), "bad_code"
        ),
    )
    return (
        lookup_join(
            raw_df,
            duplicate_keys_df,
            [feed.key],
            spread_by=POSITION_COLUMN,
            nulls_match=True,
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("first_pos", when(col("reason") == "repeat", col("first_pos")))
    )


def describe_duplicate_keys(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each duplicate natural key: record count, distinct version count and the columns that differ."""
    value_columns = sorted(
        name for name in raw_df.columns if name not in (POSITION_COLUMN, feed.key)
    )

    def has_conflicting_values(name: str) -> Column:
        value = named(name)
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    duplicate_keys_df = _find_duplicate_keys(raw_df, feed).select(feed.key)
    versions_df = (
        lookup_join(
            raw_df,
            duplicate_keys_df,
            [feed.key],
            "inner",
            spread_by=POSITION_COLUMN,
            nulls_match=True,
        )
        .groupBy(feed.key, *map(named, value_columns))
        .agg(
            count("*").alias("_copies"),
            F.min(POSITION_COLUMN).alias("_first"),
            F.max(POSITION_COLUMN).alias("_last"),
        )
    )
    return versions_df.groupBy(
        lit(feed.dataset).alias("dataset"), col(feed.key).alias("natural_key")
    ).agg(
        F.sum("_copies").alias("copies"),
        count("*").alias("versions"),
        F.min("_first").alias("first_pos"),
        F.max("_last").alias("last_pos"),
        concat_ws(
            ",", *[when(has_conflicting_values(name), name) for name in value_columns]
        ).alias("differing_columns"),
    )


def reconcile(raw_df: DataFrame, feed: Feed, classes_df: DataFrame) -> DataFrame:
    """Return one row reconciling a feed's raw row count and total amount with those of its loaded table."""
    amount = col("sale_amt") if feed is SALES else lit(None).cast("decimal(18,2)")
    raw_totals_df = raw_df.agg(
        count("*").alias("raw_rows"),
        count(date_rejection_reason(feed)).alias("filtered_rows"),
        total(amount).alias("raw_amount"),
    )
    is_valid = ~has_invalid_code()
    loaded_totals_df = _with_loaded_row_count(
        deduplicate_records(raw_df, feed), feed, classes_df
    ).agg(
        count("*").alias("first_rows"),
        count_if(is_valid).alias("kept_rows"),
        coalesce(F.sum(when(is_valid, col("loaded_rows"))), lit(0)).alias(
            "loaded_rows"
        ),
        total(when(is_valid, amount)).alias("loaded_amount"),
    )
    totals_df = raw_totals_df.unionByName(loaded_totals_df, allowMissingColumns=True)
    return totals_df.agg(
        *[F.max(name).alias(name) for name in totals_df.columns]
    ).select(
        lit(feed.dataset).alias("dataset"),
        "raw_rows",
        "filtered_rows",
        expr("raw_rows - filtered_rows - first_rows").alias("repeat_rows"),
        expr("first_rows - kept_rows").alias("bad_code_rows"),
        expr("loaded_rows - kept_rows").alias("added_rows"),
        "loaded_rows",
        "raw_amount",
        "loaded_amount",
    )


def _find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate keys and their ``first_pos``, materialized so the join planner has an accurate size estimate."""
    key_counts_df = df.groupBy(feed.key).agg(
        F.min(POSITION_COLUMN).alias("first_pos"), count("*").alias("copies")
    )
    return materialize(key_counts_df.filter(col("copies") > 1).drop("copies"))


def _with_loaded_row_count(
    df: DataFrame, feed: Feed, classes_df: DataFrame
) -> DataFrame:
    """Add each record's output row count: one, unless a property fans out to several classes sharing its description."""
    if feed is not PROPERTIES:
        return df.withColumn("loaded_rows", lit(1))
    class_counts_df = classes_df.groupBy("property_class_type_dsc").agg(
        count("*").alias("loaded_rows")
    )
    filled_df = df.fillna(NOT_APPLICABLE, ["property_class_type_dsc"])
    return lookup_join(
        filled_df,
        class_counts_df,
        ["property_class_type_dsc"],
        spread_by=POSITION_COLUMN,
    ).fillna(1, ["loaded_rows"])


def rejected_rows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Quarantine every raw row that the load rejects and list each with its rejection reason."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)

    def quarantine_rejects(feed: Feed) -> DataFrame:
        rejected_df = find_rejected_records(extract.table(feed.table), feed)
        return lake.quarantine(
            f"{feed.dataset}_rejected", run_date, rejected_df
        ).select(
            lit(feed.dataset).alias("dataset"),
            POSITION_COLUMN,
            col(feed.key).alias("natural_key"),
            "reason",
            "first_pos",
            col(PARCEL_COLUMN).alias("raw_code"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(quarantine_rejects, feed) for feed in PARCEL_FEEDS]
        )
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys in the raw feeds and the columns in which their records differ."""
    extract = Extract(spark, data_dir)

    def build_report(feed: Feed) -> DataFrame:
        return describe_duplicate_keys(extract.table(feed.table), feed)

    return union_all(
        run_concurrently(spark, [partial(build_report, feed) for feed in PARCEL_FEEDS])
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw feeds and the loaded tables."""
    extract = Extract(spark, data_dir)
    classes_df = extract.feed(CLASSES)
    return union_all(
        reconcile(extract.feed(feed), feed, classes_df) for feed in PARCEL_FEEDS
    )
