"""Validation, deduplication and normalisation of feed records.

A full extract is cleaned in three steps:

1. Keep only sales whose ``sale_date`` starts with a valid ``yyyy-MM-dd`` date after 1980-01-01.
2. Deduplicate by natural key, keeping the first record in feed order. Null keys are treated as equal.
3. Require a parcel code of 1-18 digits. If the first record is rejected, a later duplicate does not replace it.

In valid records, the parcel code is cast to an integer, ``sale_day`` replaces ``sale_date``, and null strings are
filled with a placeholder. Incremental updates go through the same date and code checks and must also have a non-null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from deedmart.feeds import PARCEL_COLUMN, POSITION_COLUMN, SALES, SALES_AFTER, Feed
from deedmart.functions.dates import leading_day, date_literal, is_date_prefix_after
from deedmart.functions.text import parcel_number
from deedmart.operators.dedupe import first_per_key

# Placeholder for nulls in string columns. Numeric nulls are left unchanged.
NOT_APPLICABLE = "Not Applicable"


def filter_in_period(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep sales that pass date validation and add ``sale_day``. Other feeds are returned unchanged."""
    if feed is not SALES:
        return df
    in_period_df = df.filter(is_date_prefix_after(col("sale_date"), SALES_AFTER))
    return in_period_df.withColumn(
        "sale_day", substring("sale_date", 1, 10).try_cast("date")
    )


def deduplicate_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first in-period record for each natural key, without further cleaning."""
    return first_per_key(filter_in_period(raw_df, feed), [feed.key], [POSITION_COLUMN])


def date_rejection_reason(feed: Feed) -> Column:
    """Return ``bad_date`` or ``too_early`` for a raw record that fails date validation, otherwise null."""
    if feed is not SALES:
        return lit(None).cast("string")
    sale_date = leading_day(col("sale_date"))
    return when(sale_date.isNull(), "bad_date").when(
        sale_date <= date_literal(SALES_AFTER), "too_early"
    )


def has_invalid_code() -> Column:
    """Check whether a raw record has an invalid parcel code."""
    return parcel_number(col(PARCEL_COLUMN)).isNull()


def normalise_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the parcel code to an integer, fill null strings and drop ``sale_date``.

    The cast value is only meaningful for a valid parcel code.
    """
    string_columns = [name for name, dtype in feed.fields.items() if dtype == "string"]
    cleaned_columns = {
        name: coalesce(name, lit(NOT_APPLICABLE)) for name in string_columns
    }
    cleaned_columns[PARCEL_COLUMN] = col(PARCEL_COLUMN).try_cast("bigint")
    return df.withColumns(cleaned_columns).drop("sale_date")


def clean_valid_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop records with an invalid parcel code and normalise the rest."""
    return normalise_records(df.filter(~has_invalid_code()), feed)


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid, normalised records of a full extract, deduplicated by natural key."""
    return clean_valid_records(deduplicate_records(raw_df, feed), feed)


def get_valid_updates(updates: DataFrame, feed: Feed) -> DataFrame:
    """Return normalised updates that have a non-null key and pass date and parcel code validation."""
    return clean_valid_records(
        filter_in_period(updates.filter(col(feed.key).isNotNull()), feed), feed
    )


def get_invalid_updates(updates: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw updates rejected by :func:`get_valid_updates`, with an added ``reason`` column."""
    reason = coalesce(
        when(col(feed.key).isNull(), "null_key"),
        date_rejection_reason(feed),
        when(has_invalid_code(), "bad_code"),
    )
    return updates.withColumn("reason", reason).filter(col("reason").isNotNull())
