"""Read feeds that use offset/limit pagination.

An endpoint fetches pages by number. :func:`scan` requests pages in growing batches until it gets a partial or empty
page. Executors fetch and parse the pages; the driver collects only the page numbers of those that aren't full.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from deedmart.feeds import POSITION_COLUMN, SALES, SALES_AFTER, Feed, source_name
from deedmart.functions.dates import is_date_prefix_after
from deedmart.operators.frames import union_all
from deedmart.operators.numbering import BlockOffsets
from deedmart.sources.objects import (
    parse_json_bodies,
    with_response_metadata,
    filter_readable,
)
from deedmart.storage.scratch import checkpoint

log = logging.getLogger(__name__)

PAGE_SIZE = 10_000
CONNECTIONS = 5
# The batch size doubles up to this many pages, which also bounds the work lost when a pull is interrupted.
MAX_PAGES_PER_BATCH = 10_000


class PageError(RuntimeError):
    """A page before the end of the feed could not be read, so the pull would be incomplete."""


class PageBatch(NamedTuple):
    """The results of one batch of page requests.

    Attributes:
        sizes: One row per request: ``page_skip`` and ``record_count``, which is null if the page failed.
        records: ``feed_pos``, ``page_skip`` and the feed's fields, for every record in the successful pages.
    """

    sizes: DataFrame
    records: DataFrame


class Endpoint(Protocol):
    """A paginated source that applies the feed's column projection and date filter at the source."""

    feed: Feed
    page_size: int

    @property
    def first_wave(self) -> int:
        """The initial batch size: the number of pages to request before checking for the end of the feed."""

    def fetch(self, pages: Sequence[int]) -> PageBatch:
        """Fetch pages by zero-based page number. ``pages`` must be in ascending order."""


@dataclass
class PullProgress:
    """Pagination state of a pull.

    Attributes:
        next_page: The first page that has not been requested yet.
        missing: Previously requested pages that need to be retried.
        last_filled: The last non-empty page.
        end: The partial or empty page that ends the feed, once known.
    """

    next_page: int = 0
    missing: list[int] = field(default_factory=list)
    last_filled: int = -1
    end: int | None = None

    @property
    def finished(self) -> bool:
        """Whether every page up to the end of the feed has been fetched."""
        return self.end is not None and not self.missing

    def fetch_wave(self, endpoint: Endpoint) -> tuple[Sequence[int], DataFrame]:
        """Retry any missing pages, otherwise fetch the next batch. Return the page numbers and the valid pages' records.

        A page is marked missing if it failed, isn't an array of records, exceeds the page size, or is partial or
        empty while a later page contains records.
        """
        batch_size = max(
            endpoint.first_wave - self.next_page,
            min(self.next_page, MAX_PAGES_PER_BATCH),
        )
        pages = self.missing or range(self.next_page, self.next_page + batch_size)
        page_size = endpoint.page_size
        batch = endpoint.fetch(pages)
        page_number = expr(f"page_skip div {page_size}")
        record_count = col("record_count")
        response_count, last_nonempty_page, failed_pages, partial_pages = (
            batch.sizes.agg(
                count("*"),
                F.max(when(record_count > 0, page_number).otherwise(-1)),
                collect_list(
                    when(
                        record_count.isNull() | (record_count > page_size), page_number
                    )
                ),
                collect_list(when(record_count < page_size, page_number)),
            ).first()
        )
        if response_count != len(pages):
            raise PageError(
                f"{endpoint.feed.endpoint} gave {response_count} answers to {len(pages)} requests"
            )

        self.next_page, self.last_filled = max(self.next_page, pages[-1] + 1), max(
            self.last_filled, last_nonempty_page
        )
        self.end = min(
            (page for page in partial_pages if page >= self.last_filled),
            default=self.end,
        )
        self.missing = sorted(
            page
            for page in failed_pages + partial_pages
            if self.end is None or page < self.end
        )
        log.info("%s has answered %d pages", endpoint.feed.endpoint, self.next_page)
        valid_df = batch.records.filter(~page_number.isin(self.missing))
        return pages, valid_df.select(
            POSITION_COLUMN, "page_skip", *endpoint.feed.fields
        )

    def require_whole(self, endpoint: Endpoint) -> None:
        """Raise :class:`PageError` if a page is missing."""
        if self.missing:
            offset = self.missing[0] * endpoint.page_size
            raise PageError(
                f"the page of {endpoint.feed.endpoint} at offset {offset} failed or came back incomplete"
            )


def scan(endpoint: Endpoint, first_page: int = 0) -> DataFrame:
    """Return each record from ``first_page`` onward exactly once: ``feed_pos``, ``page_skip`` and the feed's fields.

    The feed ends at its first partial or empty page.

    Raises:
        PageError: If a page before the end is missing, or records appear after a partial page.
    """
    progress, batch_dfs = PullProgress(first_page), []
    while not progress.finished:
        batch_dfs.append(progress.fetch_wave(endpoint)[1])
        progress.require_whole(endpoint)
    return union_all(batch_dfs)


def _build_page_offsets(
    spark: SparkSession,
    pages: Sequence[int],
    page_size: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each page's ``page_skip`` offset, split into ``num_partitions`` partitions and ascending within each."""
    page_number = (
        col("id") + pages.start
        if isinstance(pages, range)
        else lit(list(pages))[col("id").cast("int")]
    )
    return spark.range(0, len(pages), 1, num_partitions).select(
        (page_number.cast("bigint") * page_size).alias("page_skip")
    )


def select_requested_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's fields and, for the sales feed, keep only records after the cutoff date."""
    selected_df = df.select(*feed.record_fields)
    return (
        selected_df.filter(is_date_prefix_after(col("sale_date"), SALES_AFTER))
        if feed is SALES
        else selected_df
    )


class StoredEndpoint:
    """Paginates a stored table in ``feed_pos`` order, so an extract uses the same ingestion path as a live pull.

    The projection and date filter are pushed down to the table scan. The row count is known, so one batch covers
    all pages. A task that fails to read its pages is retried by Spark or fails the job.
    """

    def __init__(self, df: DataFrame, feed: Feed, page_size: int = PAGE_SIZE) -> None:
        self.feed = feed
        self.page_size = page_size
        self._records = select_requested_records(df, feed)
        self._numbering = BlockOffsets(self._records, POSITION_COLUMN)
        self.first_wave = self._numbering.count // page_size + 1

    def records(self, offset: int, limit: int) -> DataFrame:
        """Return up to ``limit`` records starting at ``offset``, each with its zero-based ``row_offset``."""
        page_df = self._numbering.slice(self._records, "row_offset", offset, limit)
        return page_df.select("row_offset", *self.feed.record_fields)

    def fetch(self, pages: Sequence[int]) -> PageBatch:
        """Read the requested pages from the table, preserving each record's original ``feed_pos``."""
        page_size = self.page_size
        page_span = pages[-1] - pages[0] + 1
        offsets_df = _build_page_offsets(self._records.sparkSession, pages, page_size)
        remaining_count = greatest(self._numbering.count - col("page_skip"), lit(0))
        records_df = self.records(pages[0] * page_size, page_span * page_size)
        records_df = records_df.withColumn(
            "page_skip", col("row_offset") - col("row_offset") % page_size
        )
        return PageBatch(
            offsets_df.withColumn(
                "record_count", least(remaining_count, lit(page_size))
            ),
            (
                records_df
                if page_span == len(pages)
                else records_df.join(offsets_df, "page_skip", "semi")
            ),
        )


def http_get(url: str, timeout: float = 120.0) -> tuple[int | None, str | None]:
    """Send a GET request and return its status code and body. The status is ``None`` if the connection failed."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpEndpoint:
    """A live OData feed at ``<base_url>/<feed.endpoint>``.

    Attributes:
        connections: Number of concurrent requests, each in its own Spark task.
        attempts: Maximum number of attempts per page before it counts as failed.
        pause: Delay between retries, in seconds.
        get: Function that sends one request. Override it to add authentication.
    """

    spark: SparkSession
    base_url: str
    feed: Feed
    page_size: int = PAGE_SIZE
    connections: int = CONNECTIONS
    attempts: int = 4
    pause: float = 10.0
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    @property
    def first_wave(self) -> int:
        """The initial batch size: one page per connection."""
        return self.connections

    @property
    def query(self) -> str:
        """The request URL shared by all pages, without the ``$skip`` parameter."""
        options = ["$select=" + ",".join(map(source_name, self.feed.fields))]
        if self.feed is SALES:
            options.append("$filter=" + quote(f"saleDate gt {SALES_AFTER.isoformat()}"))
        return f"{self.base_url.rstrip('/')}/{self.feed.endpoint}?{'&'.join(options)}&$top={self.page_size}"

    def fetch(self, pages: Sequence[int]) -> PageBatch:
        """Fetch the pages and checkpoint the responses, so downstream actions never repeat the requests.

        A record's ``feed_pos`` is its offset in the feed.
        """
        responses_df = checkpoint(with_response_metadata(self._responses(pages)))
        records_df = parse_json_bodies(
            filter_readable(responses_df), self.feed.fields, keep=["page_skip"]
        )
        return PageBatch(
            responses_df.select("page_skip", "record_count"),
            records_df.withColumn(
                POSITION_COLUMN, col("page_skip") + col("record_index")
            ),
        )

    def _responses(self, pages: Sequence[int]) -> DataFrame:
        query_url = self.query
        get = self.get
        max_attempts = self.attempts
        retry_delay = self.pause
        schema = pa.schema(
            {"page_skip": pa.int64(), "http_status": pa.int32(), "body": pa.string()}
        )

        def fetch_with_retries(offset: int) -> tuple[int | None, str | None]:
            for attempt in range(max_attempts):
                time.sleep(retry_delay if attempt else 0)
                status, body = get(f"{query_url}&$skip={offset}")
                if status == 200 and (body or "").rstrip().endswith("]"):
                    return status, body.strip()
            return status, body

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            status = body = None
            for offset in (
                offset for batch in batches for offset in batch["page_skip"].to_pylist()
            ):
                # Offsets ascend within a partition, so all pages after an empty one are also past the end of the feed.
                if (status, body) != (200, "[]"):
                    status, body = fetch_with_retries(offset)
                yield pa.record_batch([[offset], [status], [body]], schema=schema)

        offsets_df = _build_page_offsets(
            self.spark, pages, self.page_size, self.connections
        )
        return offsets_df.mapInArrow(
            fetch_partition, "page_skip bigint, http_status int, body string"
        )
