"""Incremental refresh of the published star schema, without another full extract."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from deedmart.bulk import bulk_work
from deedmart.feeds import CLASSES, PARCEL_COLUMN, SALES, Feed
from deedmart.functions.dates import date_literal
from deedmart.incremental.history import get_interior_history, get_property_history
from deedmart.incremental.sales import AppendOnlySalesTypes, MergedSales
from deedmart.operators.skew import lookup_join
from deedmart.quality.gate import (
    FACT_TESTS,
    enforce_gate,
    fails_row_test,
    build_gate_report,
)
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch
from deedmart.warehouse.calendar import build_date_dimension, with_date_key
from deedmart.warehouse.cleaning import clean
from deedmart.warehouse.declared import FACT_SALES, STAR_TABLES
from deedmart.warehouse.dimensions import (
    OPEN_END_DATE,
    TYPE_COLUMNS,
    build_class_dimension,
)
from deedmart.warehouse.fact import SURROGATE_KEY


class IncrementalStarSchema:
    """Merges and publishes a lake's sales, sales types, properties and interiors together.

    Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """

    def __init__(self, lake: Lake, loaded_on: date = PULL_DATE) -> None:
        self.lake, self.loaded_on = lake, loaded_on
        self.sales = MergedSales(lake)
        self.types = AppendOnlySalesTypes(lake)
        self.properties = get_property_history(lake, loaded_on)
        self.interiors = get_interior_history(lake, loaded_on)

    def load(self, read_feed: Callable[[Feed], DataFrame]) -> None:
        """Clean the raw full extract and load it into any tables that are not yet loaded."""

        def load_sales() -> None:
            sales = clean(read_feed(SALES), SALES)
            self.sales.load(sales, self.loaded_on)
            initial_sales = self.sales.as_loaded()
            self.types.load(sales if initial_sales is None else initial_sales)

        history_tasks = [
            partial(h.load, clean(read_feed(h.feed), h.feed))
            for h in (self.properties, self.interiors)
        ]
        with bulk_work(self.lake.spark):
            run_concurrently(self.lake.spark, [*history_tasks, load_sales])

    def merge(self, read_updates: Callable[[Feed], DataFrame]) -> None:
        """Merge raw updates, first into the dimensions and then into the sales table."""
        history_tasks = [
            partial(h.merge, read_updates(h.feed))
            for h in (self.properties, self.interiors)
        ]
        with bulk_work(self.lake.spark):
            run_concurrently(
                self.lake.spark,
                [*history_tasks, partial(self.types.merge, read_updates(SALES))],
            )
            self.sales.merge(read_updates(SALES))

    def publish(self, dates: DataFrame, classes: DataFrame) -> None:
        """Write the six warehouse tables without invalid sales, enforce the quality gate, and copy them to analytics.

        Sales are rejoined to property versions, because a late-arriving update can change which version was effective.
        """
        with bulk_work(self.lake.spark):
            self._write_warehouse(dates, classes)
            enforce_gate(build_gate_report(self.lake.warehouse.read))
            self.lake.warehouse.copy_to(self.lake.analytics, STAR_TABLES)

    @releasing_scratch()
    def _write_warehouse(self, dates: DataFrame, classes: DataFrame) -> None:
        versions = self.properties.read()
        sales_types = self.types.read()
        sales = materialize(self.sales.read())
        is_invalid = fails_row_test(FACT_TESTS)
        self.lake.quarantine("withheld_sales", self.loaded_on, sales.filter(is_invalid))
        valid_sales = with_property_version(sales.filter(~is_invalid), versions)
        fact = with_date_key(
            lookup_join(
                valid_sales,
                sales_types,
                TYPE_COLUMNS,
                spread_by=SURROGATE_KEY,
                key_source=sales,
            ),
            dates,
        )
        class_keys = classes.groupBy("property_class_type_dsc").agg(
            F.min(CLASSES.key).alias(CLASSES.key)
        )
        self.lake.warehouse.replace_all(
            {
                "dim_sale_date": dates,
                "dim_sales_type": sales_types.drop("is_new"),
                "dim_dwellings_interior": self.interiors.read(),
                "dim_property_class": build_class_dimension(classes),
                "dim_property": lookup_join(
                    versions,
                    class_keys,
                    ["property_class_type_dsc"],
                    spread_by="property_sur_key",
                ),
                "fact_sales": fact.select(*FACT_SALES.fields, "property_sur_key"),
            }
        )


def with_property_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``property_sur_key`` of the version effective on each ``sale_day``, falling back to the earliest.

    A property has at most one version per day, so the collected array is bounded by the number of days.
    """
    timeline = sort_array(
        collect_list(struct("effective_date", "property_sur_key"))
    ).alias("timeline")
    timelines = materialize(versions.groupBy("property_key").agg(timeline))
    version_count_at_sale = size(
        F.filter(
            "timeline", lambda version: version["effective_date"] <= col("sale_day")
        )
    )
    effective_key = get("timeline", greatest(version_count_at_sale - 1, lit(0)))[
        "property_sur_key"
    ]
    joined = lookup_join(sales, timelines, ["property_key"], spread_by=SURROGATE_KEY)
    return joined.withColumn("property_sur_key", effective_key).drop("timeline")


def star_incremental_publish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Merge all feed updates, validate and publish; return each sale with its property version and bedroom count."""
    extract = Extract(spark, data_dir)
    star = IncrementalStarSchema(Lake(spark, root), run_date)
    star.load(extract.feed)
    star.merge(extract.updates)
    star.publish(build_date_dimension(extract.calendar()), extract.feed(CLASSES))

    read_table = star.lake.analytics.read
    fact = read_table("fact_sales")
    effective_date = col("effective_date").alias("property_effective_date")
    versions = read_table("dim_property").select(
        "property_sur_key", effective_date, "property_zip_code"
    )
    current_interiors = read_table("dim_dwellings_interior").filter(
        col("expiration_date") == date_literal(OPEN_END_DATE)
    )
    bedroom_counts = current_interiors.groupBy(PARCEL_COLUMN).agg(
        F.sum("bedroom_cnt").alias("bedroom_cnt")
    )
    enriched = lookup_join(
        fact, versions, ["property_sur_key"], spread_by=SURROGATE_KEY
    )
    fact_columns = (
        SALES.key,
        "property_key",
        PARCEL_COLUMN,
        "sale_amt",
        "etl_date",
        "sales_type_key",
        "sale_date_key",
    )
    enriched = lookup_join(
        enriched,
        bedroom_counts,
        [PARCEL_COLUMN],
        spread_by=SURROGATE_KEY,
        key_source=fact,
    )
    return enriched.select(*fact_columns, *versions.columns, "bedroom_cnt")
