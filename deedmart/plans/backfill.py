"""Backfill the sales load for every pull retained in the working zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from deedmart.feeds import SALES
from deedmart.functions.amounts import total
from deedmart.functions.dates import date_literal
from deedmart.operators.dedupe import first_per_key
from deedmart.operators.skew import repartition_across_cores
from deedmart.sources.extract import Extract
from deedmart.sources.objects import RECORD_ORDER, parse_object_records, zone_objects
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.storage.zones import WORKING
from deedmart.warehouse.cleaning import clean_valid_records, filter_in_period

PUBLISHED_TABLE = "backfilled_sales"

# Dates are processed in batches, one job per batch. An interruption loses at most this many dates of work.
DATES_PER_STEP = 32

_SALES_SCHEMA = (
    "sales_history_key bigint, property_key bigint, real_estate_property_code bigint, sales_type_code string, "
    "sales_type_dsc string, sale_amt decimal(18,2), sale_day date, process_date date"
)
_VALIDATION_RESULT_SCHEMA = (
    "process_date date, skipped_objects bigint, fact_rows bigint, amount_sum decimal(38,2), "
    "null_keys bigint, negative_amounts bigint, published boolean"
)


class Backfill:
    """Writes and validates each date's cleaned sales, then publishes the latest date that passes.

    Committed validation results act as checkpoints: a restart skips the dates that already have one.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._sales_folder = lake.path("backfill", "sales")
        self._verdicts = CommittedTable(
            lake.spark, lake.path("backfill", "verdicts"), _VALIDATION_RESULT_SCHEMA
        )

    def run(self, objects: DataFrame) -> list[date]:
        """Backfill the pending dates in ``objects``, publish, and return the dates processed."""
        dates_df = (
            zone_objects(objects, WORKING, SALES).select("process_date").distinct()
        )
        pending_dates = sorted(
            day
            for (day,) in dates_df.join(
                self._verdicts.read(), "process_date", "anti"
            ).collect()
        )
        sales_objects_df = zone_objects(
            repartition_across_cores(objects, "object_key"), WORKING, SALES
        )
        for days in batched(pending_dates, DATES_PER_STEP):
            self._replay(sales_objects_df, days)
        self._publish()
        return pending_dates

    def sales(self) -> DataFrame:
        """Return the cleaned sales for all backfilled dates."""
        return self.lake.spark.read.schema(_SALES_SCHEMA).parquet(self._sales_folder)

    def report(self) -> DataFrame:
        """Return each date's validation result and the date whose sales were being served at that point."""
        latest_passed = F.max(when(col("published"), col("process_date"))).over(
            Window.orderBy("process_date")
        )
        return self._verdicts.read().withColumn("serving_date", latest_passed)

    def _replay(self, sales_objects_df: DataFrame, days: Sequence[date]) -> None:
        in_batch = col("process_date").isin([date_literal(day) for day in days])
        in_key_range = col("object_key").between(
            f"{WORKING}/{days[0]}", f"{WORKING}/{days[-1]}~"
        )
        sales_objects_df = sales_objects_df.filter(in_key_range & in_batch)

        records_df = filter_in_period(
            parse_object_records(sales_objects_df, SALES), SALES
        )
        sales_df = clean_valid_records(
            first_per_key(records_df, ["process_date", SALES.key], RECORD_ORDER), SALES
        ).drop(*RECORD_ORDER)
        writer = sales_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._sales_folder, mode="overwrite", partitionBy="process_date")

        stored_df = self.sales().filter(in_batch).withColumn("is_sale", lit(True))
        skip_flags_df = sales_objects_df.select(
            "process_date", col("record_count").isNull().alias("is_skipped")
        )
        validation_df = (
            stored_df.unionByName(skip_flags_df, allowMissingColumns=True)
            .groupBy("process_date")
            .agg(
                count_if("is_skipped").alias("skipped_objects"),
                count_if("is_sale").alias("fact_rows"),
                total("sale_amt").alias("amount_sum"),
                count_if(col("is_sale") & col(SALES.key).isNull()).alias("null_keys"),
                count_if(col("sale_amt") < 0).alias("negative_amounts"),
            )
            .withColumn(
                "published", (col("null_keys") == 0) & (col("negative_amounts") == 0)
            )
        )
        self._verdicts.commit(validation_df, self._verdicts.next_commit())

    def _publish(self) -> None:
        latest_date = (
            self._verdicts.read()
            .filter("published")
            .agg(F.max("process_date"))
            .first()[0]
        )
        if latest_date is not None:
            latest_sales_df = self.sales().filter(
                col("process_date") == date_literal(latest_date)
            )
            self.lake.analytics.replace(PUBLISHED_TABLE, latest_sales_df)


def zone_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the sales load for every stored process date, publishing only data that passes validation."""
    backfill = Backfill(Lake(spark, root))
    backfill.run(Extract(spark, data_dir).objects())
    return backfill.report()
