"""Raw store maintenance: zone inventory, working zone recovery and archive conversion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    octet_length,
    struct,
    substr,
    when,
)

from deedmart.feeds import FEEDS, Feed
from deedmart.functions.json_records import record_count
from deedmart.operators.frames import union_all
from deedmart.operators.skew import repartition_across_cores
from deedmart.quality.measures import build_row_metrics, aggregate_metrics
from deedmart.session import run_concurrently
from deedmart.sources.extract import Extract
from deedmart.sources.objects import (
    with_object_metadata,
    parse_object_records,
    unreadable,
    zone_objects,
)
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch
from deedmart.storage.zones import LANDING, WORKING

WORKING_OBJECTS = "working_objects"


def summarize_zones(objects: DataFrame) -> DataFrame:
    """Count objects, records and bytes per zone, process date and dataset. Invalid keys are grouped under nulls."""
    is_valid_key = (
        col("zone").isin(LANDING, WORKING)
        & col("process_date").isNotNull()
        & (col("dataset") != "")
        & (col("chunk") != "")
        & ~col("chunk").contains("/")
    )
    group_cols = [
        when(is_valid_key, col(name)).alias(name)
        for name in ("zone", "process_date", "dataset")
    ]
    return (
        with_object_metadata(repartition_across_cores(objects, "object_key"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("object_count"),
            count_if(col("record_count").isNull()).alias("unreadable_objects"),
            coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
            coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def repair_working_zone(objects: DataFrame) -> DataFrame:
    """Return the working zone repaired from the landing zone, with each object's ``outcome`` and ``record_count``.

    An object is ``ok``, ``restored`` from a valid landing copy, ``unarchived`` if only its working copy is
    valid, or ``lost``. A lost object retains its working body, if any, for inspection.
    """

    def select_zone(zone: str, alias: str) -> DataFrame:
        return objects.filter(col("object_key").startswith(f"{zone}/")).select(
            substr("object_key", lit(len(zone) + 2)).alias("object_path"),
            struct("modified_at", "body").alias(alias),
        )

    is_archived = col("archived_records").isNotNull()
    outcome = (
        when(is_archived & (col("landing.body") == col("working.body")), "ok")
        .when(is_archived, "restored")
        .when(col("record_count").isNotNull(), "unarchived")
        .otherwise("lost")
    )
    # The working copy is parsed only when there is no valid landing copy.
    return (
        select_zone(LANDING, "landing")
        .join(select_zone(WORKING, "working"), "object_path", "full")
        .withColumn("archived_records", record_count(col("landing.body")))
        .withColumn(
            "record_count",
            coalesce("archived_records", record_count(col("working.body"))),
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "kept",
            when(col("outcome") == "restored", col("landing")).otherwise(
                col("working")
            ),
        )
        .withColumn("object_key", concat(lit(f"{WORKING}/"), "object_path"))
        .select("object_key", "kept.*", "object_path", "outcome", "record_count")
    )


def recover_working_zone(lake: Lake, objects: DataFrame) -> DataFrame:
    """Write the repaired working zone to the lake and return it. The landing zone is not modified.

    Previously restored objects replace the corrupt originals in the input, so a rerun restores nothing.
    """
    if lake.recovered.has(WORKING_OBJECTS):
        valid_objects = lake.recovered.read(WORKING_OBJECTS).filter(
            col("outcome").isin("ok", "restored")
        )
        objects = objects.join(valid_objects, "object_key", "anti").unionByName(
            valid_objects.select(*objects.columns)
        )
    return lake.recovered.replace(WORKING_OBJECTS, repair_working_zone(objects))


@releasing_scratch()
def convert_archive(lake: Lake, objects: DataFrame) -> dict[Feed, DataFrame]:
    """Rewrite the landing zone's objects as one typed table per feed, partitioned by process date.

    Each record keeps its object key and array position. Unreadable objects are quarantined. The zone is scanned and
    validated once, and each downstream step reads only its own partition of the materialized result.
    """
    archived = zone_objects(repartition_across_cores(objects, "object_key"), LANDING)
    feed_objects = archived.filter(
        col("dataset").isin([feed.dataset for feed in FEEDS])
    )
    partition_key = when(col("record_count").isNull(), "unreadable").otherwise(
        col("dataset")
    )
    partitioned = materialize(
        feed_objects.withColumn("part", partition_key), partition_by=["part"]
    )

    def convert_feed(feed: Feed) -> DataFrame:
        records = parse_object_records(
            partitioned.filter(col("part") == feed.dataset), feed
        )
        return lake.store(
            f"archive/{feed.dataset}", records, partition_by=["process_date"]
        )

    unreadable_objects = unreadable(partitioned.filter(col("part") == "unreadable"))
    quarantine_task = partial(
        lake.quarantine, "unreadable_objects", "archive", unreadable_objects
    )
    *tables, _ = run_concurrently(
        lake.spark, [*[partial(convert_feed, feed) for feed in FEEDS], quarantine_task]
    )
    return dict(zip(FEEDS, tables, strict=True))


def zone_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw store: object, record and byte counts per zone, process date and dataset."""
    return summarize_zones(Extract(spark, data_dir).objects())


def zone_recover_working(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a working zone repaired from the landing archive, and report each object's recovery outcome."""
    repaired = recover_working_zone(
        Lake(spark, root), Extract(spark, data_dir).objects()
    )
    body_chars = when(col("outcome") != "lost", length("body")).cast("bigint")
    return repaired.select(
        "object_path", "outcome", "record_count", body_chars.alias("body_chars")
    )


def zone_archive_convert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the archive's JSON objects into typed tables, and report their metrics per dataset and date."""
    tables = convert_archive(Lake(spark, root), Extract(spark, data_dir).objects())
    row_metrics = union_all(
        df.select(
            lit(feed.dataset).alias("dataset"),
            "process_date",
            *build_row_metrics(feed.fields, feed.key),
        )
        for feed, df in tables.items()
    )
    return aggregate_metrics(row_metrics, "dataset", "process_date").selectExpr(
        "dataset",
        "process_date",
        "row_count as record_count",
        "key_count",
        "null_values",
        "text_chars",
    )
