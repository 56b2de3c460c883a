"""Reports on load metadata: table profiles and column lineage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag

from deedmart.feeds import FEEDS
from deedmart.functions.dates import date_literal
from deedmart.plans.load import load_from_objects, load_star
from deedmart.quality.load_records import read_lineage, read_profiles
from deedmart.quality.measures import summarise_columns
from deedmart.sources.extract import CALENDAR, PULL_DATE, Extract
from deedmart.sources.objects import zone_objects
from deedmart.storage.lake import Lake
from deedmart.storage.zones import WORKING


def compute_profile_changes(lake: Lake) -> DataFrame:
    """Return all stored profiles with each column's change in row and null counts since the previous run date."""
    window = Window.partitionBy("table_name", "column_name").orderBy("run_date")
    deltas = {
        f"{stat}_change": col(f"{stat}_count") - lag(f"{stat}_count").over(window)
        for stat in ("row", "null")
    }
    return read_profiles(lake).withColumns(deltas)


def column_lineage(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the staging tables and return each column's source feeds, fields and transformation steps."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    load_star(lake, extract.feed, extract.calendar(), run_date)
    edges = read_lineage(lake).filter(col("run_date") == date_literal(run_date))

    source_metric_cols = ("source_type", "source_rows", "source_values")
    sources = {
        **{feed.table: extract.feed(feed) for feed in FEEDS},
        CALENDAR: extract.calendar(),
    }
    source_metrics = summarise_columns(sources).toDF(
        "source_table", "source_field", *source_metric_cols
    )
    target_metric_exprs = (
        "data_type",
        "row_count as loaded_rows",
        "row_count - null_count as loaded_values",
    )
    return (
        edges.join(source_metrics, ["source_table", "source_field"], "left")
        .join(read_profiles(lake), ["run_date", "table_name", "column_name"])
        .selectExpr(*edges.columns, *source_metric_cols, *target_metric_exprs)
    )


def load_profile_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load every stored extract with full profiling and return each column's changes since the previous load."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    feed_objects = zone_objects(extract.objects(), WORKING).filter(
        col("dataset").isin([feed.dataset for feed in FEEDS])
    )
    for (run_date,) in sorted(feed_objects.select("process_date").distinct().collect()):
        load_from_objects(
            lake, extract.objects(), extract.calendar(), run_date, full_profile=True
        )
    return compute_profile_changes(lake)
