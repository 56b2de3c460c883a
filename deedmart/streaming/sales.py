"""Tables maintained from the stream of sales updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from deedmart.feeds import PROPERTIES, SALES, to_ddl
from deedmart.incremental.deliveries import commit_new_updates
from deedmart.incremental.totals import RunningTotals, with_sale_month
from deedmart.operators.dedupe import latest_per_key
from deedmart.operators.skew import lookup_join
from deedmart.sources.extract import Extract
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize
from deedmart.streaming.runtime import (
    await_all,
    start,
    start_quarantine,
    stream_updates,
)
from deedmart.warehouse.calendar import build_date_dimension, with_date_key
from deedmart.warehouse.cleaning import (
    clean,
    date_rejection_reason,
    has_invalid_code,
    get_valid_updates,
)

_LOG_FIELDS = {
    "update_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "sales_history_key": "bigint",
    "property_key": "bigint",
    "real_estate_property_code": "bigint",
    "sales_type_code": "string",
    "sale_day": "date",
    "sale_date_key": "int",
    "sale_amt": "decimal(18,2)",
}
_LATEST_FIELDS = {
    name: dtype
    for name, dtype in _LOG_FIELDS.items()
    if name not in (SALES.key, "sale_date_key")
}


class SalesChangeLog:
    """Append-only log that stores each valid update exactly once, with typed columns and a date key."""

    NAME = "sales_change_log"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._table = CommittedTable(
            lake.spark, lake.path(self.NAME), to_ddl(_LOG_FIELDS), ["update_id"]
        )

    def follow(
        self, updates: DataFrame, dim_date: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start queries that append valid ``updates`` to the log and quarantine invalid ones."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            commit_new_updates(self._table, with_date_key(batch_df, dim_date), batch_id)

        return [
            start(
                self.lake,
                self.NAME,
                get_valid_updates(updates, SALES).writeStream.foreachBatch(
                    append_batch
                ),
                every,
            ),
            start_quarantine(self.lake, self.NAME, updates, SALES, every),
        ]

    def read(self) -> DataFrame:
        """Return all committed change log records."""
        return self._table.read()


class CurrentSales:
    """Table of the latest valid update for each sale, with its update count and first fetch time."""

    NAME = "current_sales"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        fields = {
            SALES.key: "bigint",
            **_LATEST_FIELDS,
            "update_count": "bigint",
            "first_fetched_at": "timestamp_ntz",
        }
        self._table = CommittedTable(
            lake.spark, lake.path(self.NAME), to_ddl(fields), [SALES.key]
        )
        seen_schema = to_ddl({SALES.key: "bigint", **_LATEST_FIELDS})
        self._seen = CommittedTable(
            lake.spark, lake.path(f"{self.NAME}_seen"), seen_schema, ["update_id"]
        )

    def follow(
        self, updates: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start queries that upsert valid ``updates`` and quarantine invalid ones."""
        return [
            start(
                self.lake,
                self.NAME,
                get_valid_updates(updates, SALES).writeStream.foreachBatch(
                    self._upsert
                ),
                every,
            ),
            start_quarantine(self.lake, self.NAME, updates, SALES, every),
        ]

    def read(self) -> DataFrame:
        """Return the current state of each sale."""
        return self._table.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates = commit_new_updates(self._seen, batch_df, batch_id)
        merged_df = (
            new_updates.withColumns(
                {"update_count": lit(1), "first_fetched_at": col("fetched_at")}
            )
            .unionByName(self._table.read(among=new_updates.select(SALES.key)))
            .groupBy(SALES.key)
            .agg(
                max_by(
                    struct(*_LATEST_FIELDS), struct("fetched_at", "update_id")
                ).alias("latest"),
                F.sum("update_count").alias("update_count"),
                F.min("first_fetched_at").alias("first_fetched_at"),
            )
        )
        self._table.commit(
            merged_df.select(SALES.key, "latest.*", "update_count", "first_fetched_at"),
            batch_id,
        )


class IngestQualityMetrics:
    """Counts of updates that fail each data quality check, in hourly ``fetched_at`` windows."""

    NAME = "intake_quality"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        schema = (
            "window_start timestamp_ntz, row_count bigint, null_keys bigint, negative_amounts bigint, "
            "bad_dates bigint, bad_codes bigint, passed boolean"
        )
        self._table = CommittedTable(
            lake.spark, lake.path(self.NAME), schema, ["window_start"]
        )

    def follow(
        self, updates: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start aggregating quality metrics from ``updates``. Late-arriving rows update their original window."""
        checks = {
            "null_keys": col(SALES.key).isNull(),
            "negative_amounts": col("sale_amt") < 0,
            "bad_dates": date_rejection_reason(SALES).isNotNull(),
            "bad_codes": has_invalid_code(),
        }
        hourly_metrics = (
            updates.groupBy(window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("row_count"),
                *[count_if(failed).alias(name) for name, failed in checks.items()],
            )
            .select(col("window.start").alias("window_start"), "row_count", *checks)
            .withColumn("passed", greatest(*checks) == 0)
        )
        writer = hourly_metrics.writeStream.outputMode("update").foreachBatch(
            self._table.commit_batch
        )
        return [start(self.lake, self.NAME, writer, every)]

    def read(self) -> DataFrame:
        """Return the current hourly metrics."""
        return self._table.read()


class ZipTotals:
    """Sale counts and amounts by zip code and month, based on the latest update for each sale."""

    NAME = "zip_totals"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._totals = RunningTotals(
            lake, self.NAME, {"property_zip_code": "string", "sale_month": "date"}
        )

    def follow(
        self, updates: DataFrame, properties: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start applying ``updates`` to the totals, looking up zip codes in the cleaned ``properties``."""
        zip_lookup = materialize(properties.select("property_key", "property_zip_code"))

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_df = latest_per_key(batch_df, [SALES.key])
            self._totals.apply(
                lookup_join(
                    latest_df,
                    zip_lookup,
                    ["property_key"],
                    spread_by=SALES.key,
                    key_source=batch_df,
                ),
                batch_id,
            )

        writer = with_sale_month(
            get_valid_updates(updates, SALES)
        ).writeStream.foreachBatch(apply_batch)
        return [start(self.lake, self.NAME, writer, every)]

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()


def stream_sales_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate and cast incoming sales updates and append each to a change log exactly once."""
    extract = Extract(spark, data_dir)
    change_log = SalesChangeLog(Lake(spark, root))
    await_all(
        change_log.follow(
            stream_updates(extract, SALES), build_date_dimension(extract.calendar())
        )
    )
    return change_log.read()


def stream_sales_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert sales updates into a current-state table, handling out-of-order corrections."""
    current_sales = CurrentSales(Lake(spark, root))
    await_all(current_sales.follow(stream_updates(Extract(spark, data_dir), SALES)))
    return current_sales.read()


def stream_intake_quality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute hourly data quality metrics for incoming sales before they are loaded into the fact table."""
    metrics = IngestQualityMetrics(Lake(spark, root))
    await_all(metrics.follow(stream_updates(Extract(spark, data_dir), SALES)))
    return metrics.read()


def stream_zip_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain monthly totals by zip code, replacing a sale's earlier contribution when it is corrected."""
    extract = Extract(spark, data_dir)
    totals = ZipTotals(Lake(spark, root))
    await_all(
        totals.follow(
            stream_updates(extract, SALES), clean(extract.feed(PROPERTIES), PROPERTIES)
        )
    )
    return totals.read()
