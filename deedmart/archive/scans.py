"""Auditing and decoding of the responses captured during paginated API scans.

A response is *valid* if its status is 200 and its entire body is a JSON array of objects. The earliest valid
response for each page is *accepted*. A scan *ends* at its first accepted page with fewer records than requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from deedmart.feeds import SALES, Feed
from deedmart.functions.text import endpoint_name
from deedmart.operators.skew import lookup_join, repartition_across_cores
from deedmart.session import run_concurrently
from deedmart.sources.extract import Extract
from deedmart.sources.objects import (
    parse_json_bodies,
    with_response_metadata,
    failed_responses,
)
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize


def build_page_manifest(responses: DataFrame) -> DataFrame:
    """Return one row per requested page, with the offset of its scan's end page (``end_skip``), if any.

    ``response_id`` and ``record_count`` come from the accepted response and are null if no attempt was valid.
    Bodies are parsed once and never shuffled.
    """
    valid_response_id = when(col("record_count").isNotNull(), col("response_id"))
    pages = materialize(
        with_response_metadata(repartition_across_cores(responses, "response_id"))
        .groupBy("scan_id", "page_skip")
        .agg(
            count("*").alias("attempts"),
            count_if(valid_response_id.isNull()).alias("failures"),
            max_by("http_status", "response_id").alias("last_status"),
            F.max(col("page_skip") + col("page_top")).alias("next_skip"),
            F.min(valid_response_id).alias("response_id"),
            min_by("record_count", valid_response_id).alias("record_count"),
            min_by("page_top", valid_response_id).alias("page_top"),
            F.min(
                struct(
                    "response_id", endpoint_name(col("request_url")).alias("feed_name")
                )
            ).alias("opening"),
        )
    )
    partial_pages = pages.filter(col("record_count") < col("page_top"))
    scan_ends = partial_pages.groupBy("scan_id").agg(
        F.min("page_skip").alias("end_skip")
    )
    return lookup_join(pages, scan_ends, ["scan_id"], spread_by="page_skip")


def audit_scans(pages: DataFrame) -> DataFrame:
    """Reconcile each scan's loaded record count against the count implied by its end page."""
    is_past_end = col("page_skip") > col("end_skip")
    record_count = coalesce("record_count", lit(0))
    end_offset = when(
        col("page_skip") == col("end_skip"), col("page_skip") + record_count
    )
    return (
        pages.groupBy("scan_id")
        .agg(
            F.min("opening")["feed_name"].alias("feed_name"),
            F.sum("attempts").alias("responses"),
            F.sum("failures").alias("failed_responses"),
            F.sum(when(is_past_end, 0).otherwise(record_count)).alias("loaded_records"),
            F.sum(when(is_past_end, record_count).otherwise(0)).alias(
                "records_past_end"
            ),
            F.max(end_offset).alias("expected_records"),
        )
        .withColumn(
            "complete",
            expr("loaded_records <=> expected_records and records_past_end = 0"),
        )
    )


def plan_refetch(pages: DataFrame) -> DataFrame:
    """Return the ``failed`` pages before each scan's end, plus a ``continue`` offset for unfinished scans."""
    is_unfinished = col("end_skip").isNull()
    failed_pages = pages.filter(
        col("response_id").isNull()
        & (is_unfinished | (col("page_skip") < col("end_skip")))
    ).select(
        "scan_id", "page_skip", lit("failed").alias("reason"), "attempts", "last_status"
    )
    next_pages = (
        pages.filter(is_unfinished)
        .groupBy("scan_id")
        .agg(
            F.max("next_skip").alias("page_skip"),
            lit("continue").alias("reason"),
            lit(0).alias("attempts"),
        )
        .join(pages.filter(is_unfinished), ["scan_id", "page_skip"], "anti")
    )
    return failed_pages.unionByName(next_pages, allowMissingColumns=True)


def filter_feed_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the responses whose request URL matches the endpoint of ``feed``."""
    return responses.filter(
        substring_index("request_url", "?", 1).endswith(f"/{feed.endpoint}")
    )


def decode_scans(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's accepted responses into typed records, up to the end of each scan.

    Responses are filtered against the small set of excluded IDs to avoid shuffling their bodies.
    """
    within_scan = col("end_skip").isNull() | (col("page_skip") <= col("end_skip"))
    excluded = responses.join(
        build_page_manifest(responses).filter(within_scan), "response_id", "anti"
    )
    excluded_ids = materialize(
        excluded.select("response_id", lit(True).alias("left_out"))
    )
    flagged = lookup_join(
        repartition_across_cores(responses, "response_id"),
        excluded_ids,
        ["response_id"],
        spread_by="response_id",
    )
    accepted = flagged.filter(col("left_out").isNull())
    return parse_json_bodies(accepted, feed.fields, keep=["scan_id", "page_skip"])


def feed_pages_decode(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse captured sales feed responses into typed records, deduplicating retried pages."""
    responses = filter_feed_responses(Extract(spark, data_dir).responses(), SALES)
    failed = failed_responses(with_response_metadata(responses))
    lake = Lake(spark, root)
    records, _ = run_concurrently(
        spark,
        [
            lambda: decode_scans(responses, SALES),
            lambda: lake.quarantine("responses", SALES.dataset, failed),
        ],
    )
    return records


def feed_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each paginated scan loaded and whether any are missing."""
    return audit_scans(build_page_manifest(Extract(spark, data_dir).responses()))


def feed_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to request in order to resume failed or interrupted scans."""
    return plan_refetch(build_page_manifest(Extract(spark, data_dir).responses()))
