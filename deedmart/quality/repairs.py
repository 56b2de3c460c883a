"""Proposed corrections for the source data owners. These do not affect which rows a load accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, lower, trim, when

from deedmart.feeds import PARCEL_COLUMN, POSITION_COLUMN, SALES
from deedmart.functions.text import five_digit_zip, reformatted_parcel_number
from deedmart.operators.dedupe import first_per_key
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.cleaning import deduplicate_records, has_invalid_code
from deedmart.warehouse.market import Market

CITY = "property_city_name"
ZIP = "property_zip_code"


def propose_parcel_codes(rejected_df: DataFrame, properties_df: DataFrame) -> DataFrame:
    """Return a ``proposed_code`` and its ``basis`` for each raw sale rejected for an invalid parcel code.

    The basis is ``reformatted`` if the code only needs reformatting, or ``confirmed`` if the result also matches
    the property's current code. Otherwise the proposal falls back to that current code (basis ``property``),
    which may have changed since the sale. If there is no property to fall back on, the basis is ``none``.
    """
    current_codes_df = properties_df.select(
        "property_key", col(PARCEL_COLUMN).alias("current_code")
    )
    reformatted_code = reformatted_parcel_number(col(PARCEL_COLUMN))
    basis = (
        when(reformatted_code == col("current_code"), "confirmed")
        .when(reformatted_code.isNotNull(), "reformatted")
        .when(col("current_code").isNotNull(), "property")
        .otherwise("none")
    )
    return lookup_join(
        rejected_df, current_codes_df, ["property_key"], spread_by=POSITION_COLUMN
    ).select(
        POSITION_COLUMN,
        SALES.key,
        "property_key",
        col(PARCEL_COLUMN).alias("raw_code"),
        coalesce(reformatted_code, "current_code").alias("proposed_code"),
        basis.alias("basis"),
    )


def find_spelling_variants(properties_df: DataFrame) -> DataFrame:
    """Return each city or zip code ``spelling`` that differs from its ``standard`` form, with its ``property_count``.

    A city's standard form is its most frequent spelling among those differing only in case and surrounding spaces.
    """
    location_counts_df = materialize(properties_df.groupBy(CITY, ZIP).count())

    def count_by_spelling(column: str) -> DataFrame:
        by_spelling = location_counts_df.groupBy(
            lit(column).alias("column_name"), col(column).alias("spelling")
        )
        return by_spelling.agg(F.sum("count").alias("property_count"))

    cities_df = count_by_spelling(CITY).withColumn("folded", lower(trim("spelling")))
    most_frequent_df = first_per_key(
        cities_df, ["folded"], [desc("property_count"), "spelling"]
    )
    return (
        cities_df.join(
            most_frequent_df.select("folded", col("spelling").alias("standard")),
            "folded",
        )
        .drop("folded")
        .unionByName(
            count_by_spelling(ZIP).withColumn(
                "standard", five_digit_zip(col("spelling"))
            )
        )
        .filter(col("spelling") != col("standard"))
        .select("column_name", "spelling", "standard", "property_count")
    )


def parcel_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a parcel code for each sale quarantined for an invalid one, so that it can be corrected and loaded."""
    market = Market(spark, data_dir)
    rejected_df = deduplicate_records(market.extract.feed(SALES), SALES).filter(
        has_invalid_code()
    )
    materialized_df = materialize(
        rejected_df.select(POSITION_COLUMN, SALES.key, "property_key", PARCEL_COLUMN)
    )
    return propose_parcel_codes(materialized_df, market.properties)


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nonstandard city and zip code spellings that split groups in reports, each with its standard form."""
    return find_spelling_variants(Market(spark, data_dir).properties)
