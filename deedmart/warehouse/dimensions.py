"""Build dimension tables from the feeds. The transformations expect cleaned records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedmart.feeds import (
    BATHROOM_COLUMNS,
    CLASSES,
    INTERIORS,
    PARCEL_COLUMN,
    POSITION_COLUMN,
    PROPERTIES,
)
from deedmart.functions.amounts import sum_columns, positive
from deedmart.functions.dates import date_literal
from deedmart.operators.numbering import number_rows, rank_totals
from deedmart.operators.skew import lookup_join
from deedmart.sources.extract import Extract
from deedmart.warehouse.cleaning import clean

# Sentinel expiration date for the current version of a record.
OPEN_END_DATE = date(2200, 12, 31)

TYPE_COLUMNS = ("sales_type_code", "sales_type_dsc")

# A property's own class code is unreliable, so only the description is kept.
PROPERTY_COLUMNS = tuple(
    name for name in PROPERTIES.fields if name != "property_class_type_code"
)


def build_sales_type_dimension(
    sales: DataFrame, order_by: str = POSITION_COLUMN, start_key: int = 1
) -> DataFrame:
    """Return distinct pairs of type code and description, with surrogate keys in order of first appearance."""
    return assign_type_keys(
        sales.groupBy(*TYPE_COLUMNS).agg(F.min(order_by).alias(order_by)),
        order_by,
        start_key,
    )


def assign_type_keys(
    sales_types: DataFrame, order_by: str = POSITION_COLUMN, start_key: int = 1
) -> DataFrame:
    """Assign surrogate keys to sales types. Expects one row per type, holding its minimum ``order_by`` value."""
    ranked_df = rank_totals(sales_types, order_by, "sales_type_key", start=start_key)
    return ranked_df.select(*TYPE_COLUMNS, col("sales_type_key").cast("int"))


def build_interior_dimension(interiors: DataFrame, run_date: date) -> DataFrame:
    """Build one current version of each interior, with zero-based surrogate keys in feed order."""
    return number_rows(interiors, POSITION_COLUMN, "dwellings_interior_sur_key").select(
        *INTERIORS.fields,
        date_literal(OPEN_END_DATE).alias("expiration_date"),
        date_literal(run_date).alias("effective_date"),
        "dwellings_interior_sur_key",
    )


def build_class_dimension(classes: DataFrame) -> DataFrame:
    """Select the property class columns, preserving nulls and duplicate descriptions from the source."""
    return classes.select(*CLASSES.fields)


def build_property_dimension(properties: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join properties to classes on description to add the class key and code, with one row per match."""
    joined_df = lookup_join(
        properties.select(POSITION_COLUMN, *PROPERTY_COLUMNS),
        build_class_dimension(classes),
        ["property_class_type_dsc"],
        spread_by=POSITION_COLUMN,
    )
    return joined_df.select(
        *PROPERTY_COLUMNS, "property_class_type_key", "property_class_type_code"
    )


def room_totals(interiors: DataFrame) -> DataFrame:
    """Sum bedrooms and bathrooms per parcel. A floor adds no bathrooms if any of its four bathroom counts is null."""
    return interiors.groupBy(PARCEL_COLUMN).agg(
        F.sum("bedroom_cnt").alias("bedroom_cnt"),
        F.sum(sum_columns(map(col, BATHROOM_COLUMNS))).alias("bathroom_cnt"),
    )


def sum_finished_areas(interiors: DataFrame) -> DataFrame:
    """Sum positive finished floor areas per parcel as ``area``. Parcels with no positive area are omitted."""
    floors = interiors.select(
        PARCEL_COLUMN, positive("finished_area_square_feet_qty").alias("area")
    )
    return (
        floors.filter(col("area").isNotNull())
        .groupBy(PARCEL_COLUMN)
        .agg(F.sum("area").alias("area"))
    )


def dwelling_interior_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bedroom and bathroom counts across all floors of each parcel."""
    return room_totals(clean(Extract(spark, data_dir).feed(INTERIORS), INTERIORS))
