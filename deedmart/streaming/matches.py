"""Stream-stream join of sales to interior records fetched shortly before for the same parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from deedmart.feeds import INTERIORS, PARCEL_COLUMN, SALES, Feed
from deedmart.functions.dates import epoch_micros
from deedmart.functions.text import parcel_number
from deedmart.operators.skew import join_many_to_many
from deedmart.sources.extract import Extract
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.streaming.runtime import await_all, start, stream_updates

# Lookback window: an interior record can match if it was fetched at most seven days before the sale.
MAX_LEAD_MICROS = 7 * 24 * 3_600 * 1_000_000

_ARRIVAL_SCHEMA = f"is_sale boolean, update_id bigint, micros bigint, {PARCEL_COLUMN} bigint, natural_key bigint, sale_amt decimal(18,2)"
_MATCH_SCHEMA = (
    f"sale_update_id bigint, interior_update_id bigint, {PARCEL_COLUMN} bigint, sales_history_key bigint, "
    "improvement_interior_key bigint, sale_amt decimal(18,2), lead_seconds bigint"
)


class SaleInteriorMatches:
    """Joins each sale to its parcel's interiors fetched up to seven days earlier, appending each match exactly once.

    Arrivals are stored in a table rather than in join state, which would send all rows of a hot parcel to one
    task and could never be evicted. Each micro-batch reads only the arrivals within a week of its own time range.
    """

    NAME = "sale_interior_matches"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._arrivals = CommittedTable(
            lake.spark, lake.path(self.NAME, "arrivals"), _ARRIVAL_SCHEMA
        )
        self._matches = CommittedTable(
            lake.spark, lake.path(self.NAME, "matches"), _MATCH_SCHEMA
        )

    def follow(
        self, sales_df: DataFrame, interiors_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query that joins the two streams of raw updates."""
        arrivals_df = _arrivals(sales_df, SALES).unionByName(
            _arrivals(interiors_df, INTERIORS)
        )
        return [
            start(
                self.lake,
                self.NAME,
                arrivals_df.writeStream.foreachBatch(self._match),
                every,
            )
        ]

    def read(self) -> DataFrame:
        """Read all committed matches."""
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        min_micros, max_micros = batch_df.agg(F.min("micros"), F.max("micros")).first()
        if min_micros is None:
            return
        in_join_window = col("micros").between(
            min_micros - MAX_LEAD_MICROS, max_micros + MAX_LEAD_MICROS
        )
        history_df = self._arrivals.read(before=batch_id).filter(in_join_window)
        self._arrivals.commit(
            batch_df.distinct().join(history_df, ["is_sale", "update_id"], "anti"),
            batch_id,
        )
        new_df = self._arrivals.read_commit(batch_id)
        # Each match is emitted in the batch where the second of its two records arrives.
        self._matches.commit(
            _join_sales_to_interiors(
                new_df, history_df.unionByName(new_df)
            ).unionByName(_join_sales_to_interiors(history_df, new_df)),
            batch_id,
        )


def _arrivals(updates_df: DataFrame, feed: Feed) -> DataFrame:
    return updates_df.select(
        lit(feed is SALES).alias("is_sale"),
        "update_id",
        epoch_micros(col("fetched_at")).alias("micros"),
        parcel_number(col(PARCEL_COLUMN)).alias(PARCEL_COLUMN),
        col(feed.key).alias("natural_key"),
        (col("sale_amt") if feed is SALES else lit(None)).alias("sale_amt"),
    ).filter(col(PARCEL_COLUMN).isNotNull())


def _join_sales_to_interiors(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join left-side sales to right-side interiors by parcel, bucketing by week to compare only the same and prior week."""
    week_start = col("micros") - pmod("micros", lit(MAX_LEAD_MICROS))
    sales_df = left_df.filter("is_sale").select(
        col("update_id").alias("sale_update_id"),
        col("natural_key").alias(SALES.key),
        col("micros").alias("sale_micros"),
        PARCEL_COLUMN,
        "sale_amt",
        week_start.alias("week"),
    )
    interiors_df = right_df.filter("not is_sale").select(
        col("update_id").alias("interior_update_id"),
        col("natural_key").alias(INTERIORS.key),
        "micros",
        PARCEL_COLUMN,
        explode(array(week_start, week_start + MAX_LEAD_MICROS)).alias("week"),
    )
    return (
        join_many_to_many(
            sales_df,
            interiors_df,
            [PARCEL_COLUMN, "week"],
            ("sale_update_id", "interior_update_id"),
        )
        .filter((col("sale_micros") - col("micros")).between(0, MAX_LEAD_MICROS))
        .withColumn("lead_seconds", expr("(sale_micros - micros) div 1000000"))
    )


def stream_sale_interior_match(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match incoming sales to interior records fetched for the same parcel in the preceding week."""
    extract = Extract(spark, data_dir)
    matches = SaleInteriorMatches(Lake(spark, root))
    await_all(
        matches.follow(
            stream_updates(extract, SALES), stream_updates(extract, INTERIORS)
        )
    )
    return matches.read()
