"""Streaming ingestion of feed responses into the landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from deedmart.feeds import FEEDS
from deedmart.functions.text import endpoint_name
from deedmart.operators.dedupe import first_per_key
from deedmart.session import create_local_df, run_concurrently
from deedmart.sources.extract import RESPONSE_SCHEMA, Extract
from deedmart.sources.objects import (
    with_response_metadata,
    failed_responses,
    filter_readable,
)
from deedmart.storage.commits import CommittedTable
from deedmart.storage.files import Journal
from deedmart.storage.lake import Lake
from deedmart.storage.parquet import write_parquet
from deedmart.storage.zones import LANDING
from deedmart.streaming.runtime import await_all, start, stream_table

_PAGE_KEY = ["scan_id", "page_skip"]
_PARTITION_COLUMNS = ["batch", "process_date", "feed"]
_KNOWN_FEEDS = [feed.endpoint for feed in FEEDS]
_SCHEMA = f"{RESPONSE_SCHEMA}, record_count bigint, feed_name string, batch bigint, process_date date, feed string"


class LandedPages:
    """Lands the earliest valid response for each page, body unchanged, partitioned by batch, process date and feed.

    The files are deduplicated by page, so any Parquet reader can use them. An index without the bodies maps each
    page to its partition. If an earlier response for a page arrives late, only that partition is rewritten.

    URL endpoints are arbitrary, so only known feeds get their own partitions; the rest go to ``other``.
    """

    NAME = "pages"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.folder = lake.path(LANDING, self.NAME)
        schema = "scan_id bigint, page_skip bigint, landed_id bigint, partition string"
        self._index = CommittedTable(
            lake.spark, lake.path(self.NAME, "index"), schema, _PAGE_KEY
        )

    def follow(
        self, responses_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query that lands valid responses and quarantines failed ones."""
        return [
            start(
                self.lake,
                self.NAME,
                responses_df.writeStream.foreachBatch(self._land),
                every,
            )
        ]

    def read(self) -> DataFrame:
        """Read all landed pages."""
        return (
            self._scan("")
            if self._index.next_commit()
            else create_local_df(self.lake.spark, [], _SCHEMA)
        )

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        """Land a micro-batch. The index is committed last, so an interrupted batch is retried from the same state."""
        if batch_id < self._index.next_commit():
            return
        batch_df = with_response_metadata(batch_df)
        index_df = self._index.read(among=batch_df.select(*_PAGE_KEY))
        upserts_df = (
            first_per_key(filter_readable(batch_df), _PAGE_KEY, ["response_id"])
            .join(index_df, _PAGE_KEY, "left")
            .filter(col("landed_id").isNull() | (col("response_id") < col("landed_id")))
            .withColumns(
                {
                    "process_date": to_date("fetched_at"),
                    "feed_name": endpoint_name(col("request_url")),
                }
            )
            .withColumn(
                "feed",
                when(col("feed_name").isin(_KNOWN_FEEDS), col("feed_name")).otherwise(
                    "other"
                ),
            )
            .drop("landed_id", "partition")
        )
        write_pages = partial(
            write_parquet,
            upserts_df,
            f"{self.folder}/batch={batch_id}",
            _PARTITION_COLUMNS[1:],
        )
        run_concurrently(
            self.lake.spark,
            [
                write_pages,
                partial(
                    self.lake.quarantine,
                    self.NAME,
                    batch_id,
                    failed_responses(batch_df),
                ),
            ],
        )

        index_updates_df = self._scan(f"batch={batch_id}").select(
            *_PAGE_KEY, col("response_id").alias("landed_id"), _partition_path()
        )
        self._rewrite_without(
            index_df.join(index_updates_df, _PAGE_KEY, "semi"), batch_id
        )
        self._index.commit(index_updates_df, batch_id)

    def _rewrite_without(self, superseded_df: DataFrame, batch_id: int) -> None:
        """Rewrite partitions to drop superseded pages. The remaining pages are staged first, so a failure loses none."""
        partitions = superseded_df.select("partition").distinct().collect()
        if not partitions:
            return
        spark = self.lake.spark
        staging_path = self.lake.path(self.NAME, "saved")
        staging_journal = Journal(spark, self.lake.path(self.NAME, "saved_for"))
        if staging_journal.read().get("batch") != batch_id:
            retained_df = self._scan(*(row.partition for row in partitions)).join(
                superseded_df, _PAGE_KEY, "anti"
            )
            write_parquet(
                retained_df.select("*", _partition_path()).drop(*_PARTITION_COLUMNS),
                staging_path,
            )
            staging_journal.write({"batch": batch_id})

        def rewrite_partition(row: Row) -> None:
            partition_df = spark.read.parquet(staging_path).filter(
                col("partition") == row.partition
            )
            write_parquet(
                partition_df.drop("partition"), f"{self.folder}/{row.partition}"
            )

        run_concurrently(spark, [partial(rewrite_partition, row) for row in partitions])

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.lake.spark.read.schema(_SCHEMA).option("basePath", self.folder)
        return reader.parquet(*[f"{self.folder}/{folder}" for folder in folders])


def _partition_path() -> Column:
    """Build a landed page's partition path, relative to the pages folder."""
    segments = [
        concat(lit(f"{name}="), col(name).cast("string")) for name in _PARTITION_COLUMNS
    ]
    return concat_ws("/", *segments).alias("partition")


def stream_pages_to_zone(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream feed responses into the landing zone, deduplicating by page and quarantining failures."""
    pages = LandedPages(Lake(spark, root))
    await_all(
        pages.follow(
            stream_table(Extract(spark, data_dir), "feed_pages", RESPONSE_SCHEMA)
        )
    )
    return pages.read().select(
        *_PAGE_KEY, "response_id", "process_date", "feed_name", "record_count"
    )
