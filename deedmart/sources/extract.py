"""Reader for an extract of the register: a directory with one Parquet table per raw input."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedmart.feeds import CLASSES, POSITION_COLUMN, Feed, to_ddl

# Default date of the full pull of an extract's feeds; callers can override it.
PULL_DATE = date(2025, 1, 1)

CALENDAR = "sale_calendar"
CALENDAR_SCHEMA = "sale_date_key string, sale_date string, cal_year int, cal_month int, cal_day int, cal_weekday int, cal_quarter int"
RESPONSE_SCHEMA = (
    "response_id bigint, scan_id bigint, fetched_at timestamp_ntz, request_url string, "
    "page_skip bigint, page_top int, http_status int, body string"
)
OBJECT_SCHEMA = "object_key string, modified_at timestamp_ntz, body string"


@dataclass(frozen=True)
class Extract:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema if none is given."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(table)
        )

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's full snapshot: ``feed_pos`` and the selected fields."""
        if feed is CLASSES:
            return self.table(feed.table, to_ddl(feed.fields)).select(
                col(feed.key).alias(POSITION_COLUMN), "*"
            )
        return self.table(feed.table, to_ddl(feed.record_fields))

    def updates(self, feed: Feed) -> DataFrame:
        """Read the incremental updates delivered after a feed's full snapshot."""
        return self.table(feed.updates_table, to_ddl(feed.update_fields))

    def calendar(self) -> DataFrame:
        """Read the calendar table, with dates left as unparsed strings."""
        return self.table(CALENDAR, CALENDAR_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the HTTP responses captured during earlier paginated pulls."""
        return self.table("feed_pages", RESPONSE_SCHEMA)

    def objects(self) -> DataFrame:
        """Read the raw store's objects, each with its key and body."""
        return self.table("zone_objects", OBJECT_SCHEMA)
