"""Read and parse JSON arrays from feed responses and objects stored as ``<zone>/<date>/<dataset>/<chunk>``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    substr,
    when,
)

from deedmart.feeds import Feed
from deedmart.functions.dates import exact_day
from deedmart.functions.json_records import (
    parse_raw_records,
    record_count,
    extract_typed_field,
)
from deedmart.storage import files

# Sort columns that order a pull's records across its objects.
RECORD_ORDER = ("object_key", "record_index")


def read_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Read the files in a directory or bucket as ``object_key``, ``modified_at`` (UTC) and ``body``.

    Only the ``prefix`` subdirectory is listed. A dataset stored as the single file ``<zone>/<date>/<dataset>``
    is treated as one chunk named ``all``. JSON arrays aren't splittable, so each file is one value of at most 2 GB.
    """
    root = files.qualify_path(spark, root)
    key = substr("path", lit(len(root) + 2))
    is_single_file_dataset = size(split(key, "/")) == 3
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root}/{prefix}")
    )
    return files_df.select(
        when(is_single_file_dataset, concat(key, lit("/all")))
        .otherwise(key)
        .alias("object_key"),
        convert_timezone(
            None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
        ).alias("modified_at"),
        col("content").cast("string").alias("body"),
    )


def with_object_metadata(objects_df: DataFrame) -> DataFrame:
    """Add the object key's components (null if absent) and ``record_count`` (null if the body is unreadable)."""
    key_parts = split("object_key", "/", 4)
    return objects_df.withColumns(
        {
            "zone": get(key_parts, 0),
            "process_date": exact_day(get(key_parts, 1)),
            "dataset": get(key_parts, 2),
            "chunk": get(key_parts, 3),
            "record_count": record_count(col("body")),
        }
    )


def with_response_metadata(responses_df: DataFrame) -> DataFrame:
    """Add ``record_count`` to feed responses; null unless the status is 200 and the body is readable."""
    return responses_df.withColumn(
        "record_count", when(col("http_status") == 200, record_count(col("body")))
    )


def zone_objects(
    objects_df: DataFrame,
    zone: str,
    feed: Feed | None = None,
    process_date: date | None = None,
) -> DataFrame:
    """Return the objects under ``<zone>/<valid date>/<dataset>/`` with metadata, optionally filtered by feed or date.

    The filter on the known key prefix is pushed down to the scan.
    """
    prefix = f"{zone}/"
    if process_date:
        prefix += f"{process_date.isoformat()}/" + (f"{feed.dataset}/" if feed else "")
    in_dataset = col("dataset") == feed.dataset if feed else col("dataset") != ""
    annotated_df = with_object_metadata(
        objects_df.filter(col("object_key").startswith(prefix))
    )
    return annotated_df.filter(
        col("process_date").isNotNull() & in_dataset & col("chunk").isNotNull()
    )


def filter_readable(annotated_df: DataFrame) -> DataFrame:
    """Return the rows whose entire body is a valid JSON array of objects."""
    return annotated_df.filter(col("record_count").isNotNull())


def readable_body() -> Column:
    """Return ``body`` if the row's ``record_count`` marks it as readable, otherwise null.

    Unlike :func:`filter_readable`, whose predicate Spark pushes down to the scan, this is evaluated where it is used.
    """
    return when(col("record_count").isNotNull(), col("body"))


def unreadable(annotated_df: DataFrame) -> DataFrame:
    """Return the objects whose body is missing, truncated or not a JSON array of objects."""
    return annotated_df.filter(col("record_count").isNull()).select(
        "object_key", "modified_at", "body"
    )


def failed_responses(annotated_df: DataFrame) -> DataFrame:
    """Return the responses with a non-200 status or an unreadable body, as originally captured."""
    return annotated_df.filter(col("record_count").isNull()).drop("record_count")


def parse_json_bodies(
    bodies_df: DataFrame, fields: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Explode each readable ``body`` into one row per record: the ``keep`` columns, ``record_index`` and typed fields."""
    # posexplode_outer stops the optimizer from inferring a non-empty filter that would parse each body again.
    records = posexplode_outer(parse_raw_records(col("body"), fields)).alias(
        "record_index", "record"
    )
    return (
        bodies_df.select(*keep, records)
        .filter(col("record_index").isNotNull())
        .select(
            *keep,
            "record_index",
            *[
                extract_typed_field(col("record"), name, dtype)
                for name, dtype in fields.items()
            ],
        )
    )


def parse_object_records(annotated_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse readable objects into typed records, each with its process date, object key and record index."""
    bodies_df = annotated_df.withColumn("body", readable_body())
    return parse_json_bodies(
        bodies_df, feed.fields, keep=["process_date", "object_key"]
    )
