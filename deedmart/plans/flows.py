"""End-to-end pipelines from feeds, corrupted zones or deliveries to the published tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from deedmart.analytics.star import sales_by_year_zip_and_type
from deedmart.archive.upkeep import recover_working_zone
from deedmart.bulk import bulk_work
from deedmart.feeds import CLASSES, INTERIORS, PARCEL_COLUMN, PROPERTIES, SALES
from deedmart.functions.amounts import total
from deedmart.plans.ingest import pull_feeds
from deedmart.plans.load import (
    STORED_PULL_DATE,
    load_from_objects,
    load_from_working_zone,
    build_load_report,
    load_star,
)
from deedmart.plans.publish import Publication
from deedmart.quality.gate import ColumnTest, build_gate_report
from deedmart.quality.measures import summarise_tables
from deedmart.session import create_local_df
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.sources.objects import zone_objects
from deedmart.sources.paged import StoredEndpoint
from deedmart.storage.lake import Lake
from deedmart.storage.zones import WORKING
from deedmart.warehouse.dimensions import room_totals
from deedmart.warehouse.models import Model

# Source feed for each star schema table.
_FEED_BY_TABLE = {
    "dim_sales_type": SALES,
    "dim_dwellings_interior": INTERIORS,
    "dim_property_class": CLASSES,
    "dim_property": PROPERTIES,
    "fact_sales": SALES,
}


def _is_non_positive(value: Column) -> Column:
    return value <= 0


PARCEL_MODELS = (
    Model("parcel_rooms", ["dim_dwellings_interior"], room_totals),
    Model(
        "parcel_sales",
        ["fact_sales"],
        lambda fact: fact.groupBy(PARCEL_COLUMN).agg(
            total("sale_amt").alias("amount_sum")
        ),
    ),
    Model(
        "parcel_summary",
        ["parcel_sales", "parcel_rooms"],
        lambda sales, rooms: sales.join(rooms, PARCEL_COLUMN, "left"),
    ),
)
PARCEL_TESTS = (
    ColumnTest("dim_property", "property_key", "unique"),
    ColumnTest("parcel_summary", PARCEL_COLUMN, "unique"),
    ColumnTest("parcel_sales", "amount_sum", "not_null"),
    ColumnTest("parcel_summary", "bathroom_cnt", "not_null"),
    ColumnTest("parcel_rooms", "bedroom_cnt", "positive", _is_non_positive),
    ColumnTest("parcel_summary", "amount_sum", "positive", _is_non_positive),
)


def custom_models_flow(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Publish the star schema and three parcel models, adding their tests to the quality gate; report each result."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    load = partial(load_star, lake, extract.feed, extract.calendar(), run_date)
    publish_run = Publication(
        lake, run_date, load, PARCEL_MODELS, PARCEL_TESTS, set_aside=True
    )
    published = publish_run.run()
    publish_run.raise_errors()
    tested_models = {test.model for test in publish_run.tests}
    row_counts_df = summarise_tables(
        {model: (lake.warehouse.read(model).select(), None) for model in tested_models}
    )
    report_df = build_gate_report(lake.warehouse.read, publish_run.tests)
    return report_df.join(
        row_counts_df.selectExpr("table_name as model", "row_count as model_rows"),
        "model",
    ).select(
        "model",
        "column_name",
        "test_name",
        "model_rows",
        "failures",
        "passed",
        lit(published).alias("published"),
    )


def published_sales_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Ingest, load, test and publish, then report sales by year, zip code and type using only the published tables."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    pull_feeds(lake, lambda feed: StoredEndpoint(extract.feed(feed), feed), run_date)
    load = partial(load_from_working_zone, lake, extract.calendar(), run_date)
    publish_run = Publication(lake, run_date, load, set_aside=True)
    if not publish_run.run():
        raise RuntimeError(f"publication of {run_date} failed: {publish_run.results()}")
    with bulk_work(spark):
        return lake.store(
            "reports/sales_by_year_zip_and_type",
            sales_by_year_zip_and_type(lake.analytics.read),
        )


def zone_restore_publish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = STORED_PULL_DATE,
) -> DataFrame:
    """Restore a corrupted working zone from the archive, then load, test and publish from it; report per table."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    recovered_df = recover_working_zone(lake, extract.objects())
    publish_run = Publication(
        lake,
        run_date,
        partial(load_from_objects, lake, recovered_df, extract.calendar(), run_date),
    )
    published = publish_run.run()
    publish_run.raise_errors()

    outcome_filters = {
        f"{outcome}_objects": col("outcome") == outcome
        for outcome in ("restored", "lost")
    }
    run_objects_df = zone_objects(recovered_df, WORKING, process_date=run_date)
    feed_counts_df = run_objects_df.groupBy("dataset").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in outcome_filters.items()
        ]
    )
    table_sources = [(table, feed.dataset) for table, feed in _FEED_BY_TABLE.items()]
    table_counts_df = create_local_df(
        spark, table_sources, "table_name string, dataset string"
    ).join(feed_counts_df, "dataset")
    totals_df = build_load_report(lake.warehouse).drop("load_order")
    report_df = totals_df.join(table_counts_df, "table_name", "left").fillna(
        0, list(outcome_filters)
    )
    return report_df.select(
        "table_name",
        *outcome_filters,
        *totals_df.columns[1:],
        lit(published).alias("published"),
    )
