"""Load the full star schema from raw records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct, when

from deedmart.bulk import bulk_work
from deedmart.feeds import CLASSES, FEEDS, PARCEL_FEEDS, POSITION_COLUMN, Feed
from deedmart.operators.numbering import compute_group_offsets
from deedmart.operators.skew import lookup_join
from deedmart.quality.load_records import write_load_metadata
from deedmart.quality.measures import summarise_tables
from deedmart.session import run_concurrently
from deedmart.sources.csv_files import read_csv, write_csv
from deedmart.sources.extract import CALENDAR_SCHEMA, PULL_DATE, Extract
from deedmart.sources.objects import (
    parse_object_records,
    filter_readable,
    unreadable,
    zone_objects,
)
from deedmart.sources.paged import select_requested_records
from deedmart.storage.database import Database
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch
from deedmart.storage.zones import WORKING, IncompletePullError
from deedmart.warehouse.calendar import (
    generate_date_dimension,
    build_date_dimension,
    is_valid_calendar_row,
)
from deedmart.warehouse.cleaning import (
    deduplicate_records,
    has_invalid_code,
    normalise_records,
)
from deedmart.warehouse.declared import STAR, STAR_TABLES
from deedmart.warehouse.star import build_star

log = logging.getLogger(__name__)

# Default pull date for loads from the object store.
STORED_PULL_DATE = date(2024, 12, 1)


def clean_and_quarantine_feed(
    lake: Lake, feed: Feed, raw_df: DataFrame, run_date: date
) -> DataFrame:
    """Deduplicate a feed once, quarantine records with invalid parcel codes, and return the cleaned valid records.

    Rejected records keep their raw values in a separate struct column, so the quarantine step reads only that column.
    """
    raw_if_rejected = when(has_invalid_code(), struct(*feed.record_fields))
    records_df = materialize(
        normalise_records(
            deduplicate_records(raw_df, feed).withColumn("refused", raw_if_rejected),
            feed,
        )
    )
    is_rejected = col("refused")[POSITION_COLUMN].isNotNull()
    rejected_df = records_df.filter(is_rejected).select(
        "refused.*", lit("bad_code").alias("reason")
    )
    lake.quarantine(feed.dataset, run_date, rejected_df)
    return records_df.filter(~is_rejected).drop("refused")


def clean_and_quarantine_calendar(
    lake: Lake, calendar_rows: DataFrame, run_date: date
) -> DataFrame:
    """Quarantine invalid calendar rows and return the date dimension."""
    lake.quarantine(
        "calendar", run_date, calendar_rows.filter(~is_valid_calendar_row())
    )
    return build_date_dimension(calendar_rows)


def store_calendar_file(lake: Lake, extract: Extract) -> str:
    """Write an extract's calendar to the lake as the CSV input for loads, and return its path."""
    path = lake.path("calendar")
    write_csv(extract.calendar(), path)
    return path


def read_calendar_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a calendar CSV file with a header. Columns: key, day, year, month, day of month, weekday, quarter."""
    return read_csv(spark, path, CALENDAR_SCHEMA, line_end=None)


@releasing_scratch()
def load_star(
    lake: Lake,
    read_feed: Callable[[Feed], DataFrame],
    calendar_rows: DataFrame | None,
    run_date: date,
    database: Database | None = None,
    full_profile: bool = False,
) -> None:
    """Replace the six tables of ``database``, by default the staging database, and record their profile and lineage.

    All inputs are read and validated first, so unreadable input leaves the previous load intact. Then every staging
    table is truncated and the five dimensions are loaded, followed by the fact table. An interrupted load therefore
    never leaves stale facts alongside new dimensions, and reruns are idempotent. In any other database the six
    tables are swapped in together, and no other table is modified.

    Without ``calendar_rows``, a calendar that covers all sales is generated.
    """
    database = database or lake.staging

    def clean_feed(feed: Feed) -> DataFrame:
        return clean_and_quarantine_feed(lake, feed, read_feed(feed), run_date)

    sales_df, interiors_df, properties_df, classes_df, dates_df = run_concurrently(
        lake.spark,
        [
            *[partial(clean_feed, feed) for feed in PARCEL_FEEDS],
            lambda: materialize(read_feed(CLASSES)),
            lambda: (
                None
                if calendar_rows is None
                else clean_and_quarantine_calendar(lake, calendar_rows, run_date)
            ),
        ],
    )
    dates_df = generate_date_dimension(sales_df) if dates_df is None else dates_df
    tables = build_star(
        sales_df, interiors_df, properties_df, classes_df, dates_df, run_date
    )

    if database is lake.staging:
        database.truncate_all()
        database.replace_all({table: tables.pop(table) for table in STAR_TABLES[:-1]})
    database.replace_all(tables)
    write_load_metadata(lake, database, run_date, full_profile)
    log.info("loaded %s for %s", database.name, run_date)


def load_from_working_zone(
    lake: Lake,
    calendar_rows: DataFrame | None,
    run_date: date,
    full_profile: bool = False,
) -> None:
    """Load the staging tables from the run date's pull in the lake's working zone."""
    read_feed = partial(lake.working.read, process_date=run_date)
    with bulk_work(lake.spark):
        load_star(lake, read_feed, calendar_rows, run_date, full_profile=full_profile)


def require_all_feeds(objects: DataFrame, run_date: date) -> None:
    """Raise :class:`IncompletePullError` if a feed has no readable object, which would load as an empty table."""
    for feed in FEEDS:
        if filter_readable(zone_objects(objects, WORKING, feed, run_date)).isEmpty():
            raise IncompletePullError(
                f"the pull of {run_date} has no readable object of {feed.dataset}"
            )


@releasing_scratch()
def load_from_objects(
    lake: Lake,
    objects: DataFrame,
    calendar_rows: DataFrame | None,
    run_date: date,
    full_profile: bool = False,
) -> None:
    """Load the staging tables from the run date's JSON array objects. Unreadable objects are quarantined."""

    def parse_feed(feed: Feed) -> DataFrame:
        records_df = materialize(
            parse_object_records(zone_objects(objects, WORKING, feed, run_date), feed)
        )
        offsets_df = compute_group_offsets(records_df, "object_key", "first_position")
        joined_df = lookup_join(
            records_df, offsets_df, ["object_key"], "inner", spread_by="record_index"
        )
        return joined_df.select(
            (col("first_position") + col("record_index")).alias(POSITION_COLUMN),
            *feed.fields,
        )

    def quarantine_unreadable() -> None:
        run_objects_df = zone_objects(objects, WORKING, process_date=run_date)
        unreadable_df = unreadable(
            run_objects_df.filter(col("dataset").isin([feed.dataset for feed in FEEDS]))
        )
        if count := lake.quarantine(
            "unreadable_objects", run_date, unreadable_df
        ).count():
            log.warning(
                "skipped %d unreadable objects of %s; they are in the quarantine",
                count,
                run_date,
            )

    *feed_dfs, _ = run_concurrently(
        lake.spark,
        [*[partial(parse_feed, feed) for feed in FEEDS], quarantine_unreadable],
    )
    load_star(
        lake,
        dict(zip(FEEDS, feed_dfs, strict=True)).get,
        calendar_rows,
        run_date,
        full_profile=full_profile,
    )


def build_load_report(database: Database) -> DataFrame:
    """Return control totals for the six loaded tables: rows, distinct keys, sum of keys, nulls and sum of amounts."""
    tables = {table.name: (database.read(table.name), table.key) for table in STAR}
    load_order = array_position(lit(list(STAR_TABLES)), col("table_name")).cast("int")
    return summarise_tables(tables).select(
        "table_name",
        load_order.alias("load_order"),
        "row_count",
        "key_count",
        "key_sum",
        "null_values",
        "amount_sum",
    )


def elt_full_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Write an extract to the working zone, reload all six staging tables from there, and report control totals."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    write_tasks = [
        partial(
            lake.working.write,
            feed,
            run_date,
            select_requested_records(extract.feed(feed), feed),
        )
        for feed in FEEDS
    ]
    *_, calendar_path = run_concurrently(
        spark, [*write_tasks, partial(store_calendar_file, lake, extract)]
    )
    load_from_working_zone(lake, read_calendar_file(spark, calendar_path), run_date)
    return build_load_report(lake.staging)


def elt_from_working_zone(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = STORED_PULL_DATE,
) -> DataFrame:
    """Load the star schema from one date's stored JSON objects; return the fact table with sale type and zip code."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    load_from_objects(lake, extract.objects(), extract.calendar(), run_date)

    fact_df = lake.staging.read("fact_sales")
    sales_types_df = lake.staging.read("dim_sales_type").select(
        "sales_type_key", "sales_type_dsc"
    )
    zip_codes_df = (
        lake.staging.read("dim_property")
        .select("property_key", "property_zip_code")
        .distinct()
    )
    enriched_df = lookup_join(
        fact_df, zip_codes_df, ["property_key"], spread_by="sales_history_sur_key"
    )
    enriched_df = lookup_join(
        enriched_df,
        sales_types_df,
        ["sales_type_key"],
        spread_by="sales_history_sur_key",
        key_source=fact_df,
    )
    return enriched_df.select(*fact_df.columns, "sales_type_dsc", "property_zip_code")
