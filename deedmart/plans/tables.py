"""Jobs that load or export a single star schema table. Each job returns the table as stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedmart.feeds import CLASSES, INTERIORS, PROPERTIES, SALES
from deedmart.plans.load import (
    read_calendar_file,
    clean_and_quarantine_calendar,
    clean_and_quarantine_feed,
    store_calendar_file,
)
from deedmart.sources.csv_files import read_csv, write_csv
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.database import Database
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize
from deedmart.warehouse.calendar import build_date_dimension
from deedmart.warehouse.cleaning import clean
from deedmart.warehouse.dimensions import (
    build_class_dimension,
    build_interior_dimension,
    build_property_dimension,
    build_sales_type_dimension,
)
from deedmart.warehouse.fact import build_sales_fact_by_code, build_sales_tables


def export_table(database: Database, table: str, output_dir: str) -> DataFrame:
    """Write a table as CSV to ``<folder>/<table>``, replacing its earlier export, and read the files back."""
    df = database.read(table)
    write_csv(df, f"{output_dir}/{table}")
    return read_csv(database.spark, f"{output_dir}/{table}", df.schema)


def dim_sale_date(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the date dimension from the calendar CSV file, quarantining invalid rows."""
    lake = Lake(spark, root)
    calendar_df = read_calendar_file(
        spark, store_calendar_file(lake, Extract(spark, data_dir))
    )
    return lake.staging.replace(
        "dim_sale_date", clean_and_quarantine_calendar(lake, calendar_df, run_date)
    )


def dim_sales_type(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the sales-type dimension, assigning keys in order of first appearance in the sales feed."""
    sales = clean(Extract(spark, data_dir).feed(SALES), SALES)
    return Lake(spark, root).staging.replace(
        "dim_sales_type", build_sales_type_dimension(sales)
    )


def dim_dwellings_interior(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the dwelling-interior dimension with validity dates and gapless surrogate keys."""
    lake = Lake(spark, root)
    interiors = clean_and_quarantine_feed(
        lake, INTERIORS, Extract(spark, data_dir).feed(INTERIORS), run_date
    )
    return lake.staging.replace(
        "dim_dwellings_interior", build_interior_dimension(interiors, run_date)
    )


def dim_property_class(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the property class feed unchanged as a dimension."""
    classes = build_class_dimension(Extract(spark, data_dir).feed(CLASSES))
    return Lake(spark, root).staging.replace("dim_property_class", classes)


def dim_property(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the property dimension, looking up each property's class by its description."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    properties = clean_and_quarantine_feed(
        lake, PROPERTIES, extract.feed(PROPERTIES), run_date
    )
    return lake.staging.replace(
        "dim_property", build_property_dimension(properties, extract.feed(CLASSES))
    )


def fact_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the sales fact table (one row per sale) and the sales-type dimension it references."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    sales = clean_and_quarantine_feed(lake, SALES, extract.feed(SALES), run_date)
    lake.staging.replace_all(
        build_sales_tables(sales, build_date_dimension(extract.calendar()), run_date)
    )
    return lake.staging.read("fact_sales")


def fact_sales_by_code(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Build the fact table, joining sales types on code only. Sales whose code has several descriptions fan out."""
    extract = Extract(spark, data_dir)
    sales = materialize(clean(extract.feed(SALES), SALES))
    return build_sales_fact_by_code(
        sales, build_date_dimension(extract.calendar()), run_date
    )


def export_table_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the property dimension to CSV and return the exported data."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    properties = clean(extract.feed(PROPERTIES), PROPERTIES)
    lake.staging.replace(
        "dim_property", build_property_dimension(properties, extract.feed(CLASSES))
    )
    return export_table(lake.staging, "dim_property", lake.path("exports"))
