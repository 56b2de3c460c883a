"""Ingest the feeds into the raw zones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    min_by,
    substring_index,
    when,
)

from deedmart.bulk import bulk_work
from deedmart.feeds import FEEDS, POSITION_COLUMN, SALES, Feed, to_ddl
from deedmart.functions.dates import date_literal
from deedmart.operators.frames import union_all
from deedmart.operators.numbering import number_rows
from deedmart.quality.measures import build_row_metrics, summarise_tables
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.sources.paged import (
    PAGE_SIZE,
    Endpoint,
    PullProgress,
    StoredEndpoint,
    scan,
)
from deedmart.storage.files import Journal, ManagedFolder
from deedmart.storage.lake import Lake
from deedmart.storage.parquet import write_parquet
from deedmart.storage.scratch import releasing_scratch
from deedmart.storage.zones import LANDING, WORKING


class Pull:
    """Ingests one feed for one date, checkpointing each batch of pages so that it survives an interruption.

    Records are written to the zones only once the feed is complete, so loads never see a partial feed.
    """

    def __init__(self, lake: Lake, feed: Feed, process_date: date) -> None:
        self.lake = lake
        self.feed = feed
        self.process_date = process_date
        self._folder = lake.path("pulls", feed.dataset, process_date.isoformat())
        self._journal = Journal(lake.spark, f"{self._folder}/_journal")

    def run(self, connect: Callable[[Feed], Endpoint], resume: bool = False) -> None:
        """Fetch all pages of the feed. With ``resume``, skip the pages stored by earlier attempts."""
        state = self._journal.read() if resume else {}
        if state.get("in_zones"):
            return
        spark = self.lake.spark
        endpoint = connect(self.feed)
        created_dirs = []
        if state.get("page_size", endpoint.page_size) != endpoint.page_size:
            raise ValueError(
                f"this pull was begun with pages of {state['page_size']} records"
            )
        progress = PullProgress(**state.get("progress", {}))
        batches = state.get("waves", [])
        state |= {
            "attempt": state.get("attempt", 0) + 1,
            "page_size": endpoint.page_size,
            "waves": batches,
        }
        self._journal.write(state)
        while not progress.finished:
            created_dirs.append(batch_dir := ManagedFolder(spark, self._folder, "wave"))
            with releasing_scratch():
                pages, records_df = progress.fetch_wave(endpoint)
                write_parquet(records_df, batch_dir.path)
            page_ranges = (
                [[pages[0], pages[-1]]]
                if isinstance(pages, range)
                else [[page, page] for page in pages]
            )
            batches.append(
                {
                    "folder": batch_dir.name,
                    "attempt": state["attempt"],
                    "pages": page_ranges,
                }
            )
            self._journal.write(state := state | {"progress": asdict(progress)})
            progress.require_whole(endpoint)

        batch_paths = [f"{self._folder}/{batch['folder']}" for batch in batches]
        feed_df = spark.read.schema(to_ddl(self.feed.record_fields)).parquet(
            *batch_paths
        )
        self.lake.landing.write(self.feed, self.process_date, feed_df)
        self.lake.landing.copy_to(self.lake.working, self.feed, self.process_date)
        self._journal.write(state | {"in_zones": True})
        for batch_dir in created_dirs:
            batch_dir.remove()

    def paged_records(self, *columns: Column) -> DataFrame:
        """Return the working zone records, each with its ``page_skip`` and the ``attempt`` that fetched it.

        If given, ``columns`` are selected instead of the feed's fields, which avoids shuffling those fields.
        """
        state = self._journal.read()
        records_df = self.lake.working.read(self.feed, self.process_date)
        numbered_df = number_rows(
            records_df.select(POSITION_COLUMN, *columns) if columns else records_df,
            POSITION_COLUMN,
            "row_offset",
        )
        page = expr(f"row_offset div {state['page_size']}")
        attempt_exprs = [
            when(page.between(*page_range), batch["attempt"])
            for batch in state["waves"]
            for page_range in batch["pages"]
        ]
        return numbered_df.withColumns(
            {
                "page_skip": page * state["page_size"],
                "attempt": coalesce(*reversed(attempt_exprs)),
            }
        )


def pull_feeds(
    lake: Lake,
    connect: Callable[[Feed], Endpoint],
    process_date: date,
    resume: bool = False,
) -> None:
    """Fetch all four feeds in full and write the raw records to the landing and working zones.

    Each source is read once; the working zone is copied from the landing zone. Other dates stay untouched.
    """
    with bulk_work(lake.spark):
        run_concurrently(
            lake.spark,
            [
                partial(Pull(lake, feed, process_date).run, connect, resume)
                for feed in FEEDS
            ],
        )


def build_page_report(lake: Lake, process_date: date) -> DataFrame:
    """Report the fetch attempt, first and last key, and control totals for each page of a completed pull."""
    metrics_df = union_all(
        Pull(lake, feed, process_date)
        .paged_records(*build_row_metrics(feed.fields, feed.key))
        .withColumn("dataset", lit(feed.dataset))
        for feed in FEEDS
    )
    return metrics_df.groupBy("dataset", "page_skip", "attempt").agg(
        min_by("key", POSITION_COLUMN).alias("first_key"),
        max_by("key", POSITION_COLUMN).alias("last_key"),
        count("*").alias("record_count"),
        count_distinct("key").alias("key_count"),
        F.sum("nulls").alias("null_values"),
        F.sum("chars").alias("text_chars"),
    )


def build_zone_report(lake: Lake, process_date: date) -> DataFrame:
    """Report record, distinct key, null and text character counts per zone and feed for one date."""
    zones = {LANDING: lake.landing, WORKING: lake.working}
    tables = {
        f"{name}/{feed.dataset}": (
            zone.read(feed, process_date).select(*feed.fields),
            feed.key,
        )
        for name, zone in zones.items()
        for feed in FEEDS
    }
    return summarise_tables(tables).select(
        substring_index("table_name", "/", 1).alias("zone"),
        substring_index("table_name", "/", -1).alias("dataset"),
        date_literal(process_date).alias("process_date"),
        col("row_count").alias("record_count"),
        "key_count",
        "null_values",
        "text_chars",
    )


def ingest_feeds_to_zones(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Ingest an extract's four feeds page by page into the landing and working zones, and report what was stored."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    pull_feeds(lake, lambda feed: StoredEndpoint(extract.feed(feed), feed), run_date)
    return build_zone_report(lake, run_date)


def sales_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through the filtered sales feed, returning each record once with its page offset."""
    return scan(StoredEndpoint(Extract(spark, data_dir).feed(SALES), SALES))


def sales_feed_page(
    spark: SparkSession, data_dir: str, skip: int = 2_000, top: int = PAGE_SIZE
) -> DataFrame:
    """Fetch one page of the filtered sales feed by offset and limit."""
    return StoredEndpoint(Extract(spark, data_dir).feed(SALES), SALES).records(
        skip, top
    )
