"""Cleaned datasets from an extract or a lake, and common joins between them, for use in reports and models."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, year

from deedmart.feeds import (
    CLASSES,
    INTERIORS,
    PARCEL_COLUMN,
    PARCEL_FEEDS,
    POSITION_COLUMN,
    PROPERTIES,
    SALES,
    Feed,
)
from deedmart.functions.dates import date_literal
from deedmart.operators.dedupe import first_per_key
from deedmart.operators.skew import HotKeys, lookup_join
from deedmart.session import run_concurrently
from deedmart.sources.extract import CALENDAR, Extract
from deedmart.storage import files
from deedmart.storage.database import Database
from deedmart.storage.lake import Lake
from deedmart.storage.parquet import write_parquet
from deedmart.warehouse.calendar import build_date_dimension
from deedmart.warehouse.cleaning import NOT_APPLICABLE, clean
from deedmart.warehouse.dimensions import OPEN_END_DATE, PROPERTY_COLUMNS
from deedmart.warehouse.fact import SURROGATE_KEY

# Marker file indicating that a directory holds a complete cleaned copy of an extract.
CLEANED_MARKER = "_CLEANED"


class Market:
    """Lazy DataFrames over one snapshot of the data. Reports read only the columns they use.

    ``data_dir`` is an extract, a cleaned copy written by :meth:`save`, or the root of a lake. Cleaning shuffles every
    record and dominates the cost of a report, so save a copy when running several reports on the same extract.

    For a lake, only published tables are read, so reports only see data that has passed the quality tests. The fact
    table stores only a date key, so sales whose date is missing from the date dimension are excluded.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.extract = Extract(spark, data_dir)
        is_lake = files.exists(spark, f"{data_dir}/analytics/fact_sales")
        self._published = Lake(spark, data_dir).analytics if is_lake else None
        self._is_cleaned = is_lake or files.exists(
            spark, f"{data_dir}/{CLEANED_MARKER}"
        )

    @cached_property
    def dates(self) -> DataFrame:
        """The date dimension."""
        return (
            self._published.read("dim_sale_date")
            if self._published
            else build_date_dimension(self.extract.calendar())
        )

    @cached_property
    def classes(self) -> DataFrame:
        """The property class lookup table."""
        return (
            self._published.read("dim_property_class")
            if self._published
            else self.extract.feed(CLASSES)
        )

    @cached_property
    def sales(self) -> DataFrame:
        """One row per sale, with ``sale_day``, ``sale_year`` and ``given_type_code`` (null if the source has no code)."""
        return self._cleaned(SALES).withColumn("sale_year", year("sale_day"))

    @cached_property
    def priced_sales(self) -> DataFrame:
        """Sales with a positive amount."""
        return self.sales.filter(col("sale_amt") > 0)

    @cached_property
    def sale_keys(self) -> DataFrame:
        """Approximate property keys and parcel numbers of :attr:`sales`, from a plain scan, for hot key detection."""
        source_df = self.sales if self._is_cleaned else self.extract.feed(SALES)
        return source_df.select(
            "property_key", col(PARCEL_COLUMN).try_cast("bigint").alias(PARCEL_COLUMN)
        )

    @cached_property
    def hot_keys(self) -> HotKeys:
        """Skewed property and parcel keys in the sales, detected once and shared by this instance's lookup joins."""
        return HotKeys(self.sale_keys, ["property_key"], [PARCEL_COLUMN])

    @cached_property
    def properties(self) -> DataFrame:
        """One row per property with a non-null key."""
        return self._cleaned(PROPERTIES).filter(col("property_key").isNotNull())

    @cached_property
    def interiors(self) -> DataFrame:
        """One row per floor of a dwelling."""
        return self._cleaned(INTERIORS)

    def with_property(
        self, sales: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Join the given property ``columns`` to sales on ``property_key``."""
        lookup_df = self.properties.select("property_key", *columns)
        return lookup_join(
            sales,
            lookup_df,
            ["property_key"],
            how,
            spread_by=POSITION_COLUMN,
            key_source=self.hot_keys,
        )

    def with_parcel(
        self, sales: DataFrame, parcels: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join sales to ``parcels`` on the sale's own parcel number, which must be unique in ``parcels``."""
        return lookup_join(
            sales,
            parcels,
            [PARCEL_COLUMN],
            how,
            spread_by=POSITION_COLUMN,
            key_source=self.hot_keys,
        )

    def save(self, output_dir: str) -> None:
        """Write the cleaned feeds, property classes and calendar to a new directory."""
        spark = self.extract.spark
        if files.exists(spark, output_dir):
            raise FileExistsError(output_dir)
        tables = {f"cleaned_{feed.table}": self._cleaned(feed) for feed in PARCEL_FEEDS}
        tables |= {name: self.extract.table(name) for name in (CLASSES.table, CALENDAR)}
        target = Extract(spark, output_dir)
        run_concurrently(
            spark,
            [
                partial(write_parquet, df, target.path(name))
                for name, df in tables.items()
            ],
        )
        files.create_text(spark, f"{output_dir}/{CLEANED_MARKER}")

    def _cleaned(self, feed: Feed) -> DataFrame:
        if self._published:
            return _read_published_records(self._published, feed)
        if self._is_cleaned:
            return self.extract.table(f"cleaned_{feed.table}")
        raw_df = self.extract.feed(feed)
        return clean(
            (
                raw_df.withColumn("given_type_code", col("sales_type_code"))
                if feed is SALES
                else raw_df
            ),
            feed,
        )


def _read_published_records(database: Database, feed: Feed) -> DataFrame:
    """Reconstruct a feed's cleaned records from the star schema, using only current rows of versioned dimensions."""
    if feed is SALES:
        fact_df = database.read("fact_sales").withColumnRenamed(
            SURROGATE_KEY, POSITION_COLUMN
        )
        date_lookup = (
            database.read("dim_sale_date")
            .groupBy("sale_date_key")
            .agg(F.min("sale_date").alias("sale_day"))
        )
        joined_df = lookup_join(
            fact_df,
            database.read("dim_sales_type"),
            ["sales_type_key"],
            spread_by=POSITION_COLUMN,
        )
        source_type_code = nullif("sales_type_code", lit(NOT_APPLICABLE)).alias(
            "given_type_code"
        )
        sales = lookup_join(
            joined_df,
            date_lookup,
            ["sale_date_key"],
            "inner",
            spread_by=POSITION_COLUMN,
            key_source=fact_df,
        )
        return sales.select(
            *[name for name in SALES.record_fields if name != "sale_date"],
            source_type_code,
            "sale_day",
        )

    dim_df = database.read(f"dim_{feed.dataset}")
    if "expiration_date" in dim_df.columns:
        dim_df = dim_df.filter(col("expiration_date") == date_literal(OPEN_END_DATE))
    if feed is INTERIORS:
        return dim_df.select(
            col("dwellings_interior_sur_key").alias(POSITION_COLUMN), *feed.fields
        )
    # Deduplicate, since a property has one row for each class that matches its class description.
    return first_per_key(
        dim_df.select(col(feed.key).alias(POSITION_COLUMN), *PROPERTY_COLUMNS),
        [feed.key],
        [POSITION_COLUMN],
    )
