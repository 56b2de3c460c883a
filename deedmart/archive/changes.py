"""Schema drift detection and sales change data capture (CDC) across consecutive archived snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    lag,
    lead,
    lit,
    posexplode_outer,
    struct,
    when,
)

from deedmart.feeds import SALES
from deedmart.functions.amounts import sum_columns
from deedmart.functions.json_records import (
    field_kind,
    deduplicate_entries,
    parse_tagged_records,
)
from deedmart.operators.dedupe import first_per_key
from deedmart.operators.skew import repartition_across_cores
from deedmart.sources.extract import Extract
from deedmart.sources.objects import (
    RECORD_ORDER,
    parse_object_records,
    readable_body,
    zone_objects,
)
from deedmart.storage.scratch import materialize
from deedmart.storage.zones import LANDING

_JSON_TYPES = ("null", "number", "text", "other")


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Count the records where each field is absent or has each JSON type, per dataset and process date.

    Every field ever seen in a dataset is reported for each of its dates. A field is flagged as ``drifted`` when
    any of its counts changed from zero to non-zero, or vice versa, since the dataset's previous date.
    """
    snapshot_keys = ("dataset", "process_date")
    type_count_cols = [f"{json_type}_count" for json_type in _JSON_TYPES]
    fields = (
        zone_objects(repartition_across_cores(objects, "object_key"), LANDING)
        .select(
            *snapshot_keys,
            explode_outer(parse_tagged_records(readable_body())).alias("record"),
        )
        .filter(col("record").isNotNull())
        .select(
            *snapshot_keys,
            posexplode_outer(deduplicate_entries(col("record"))).alias(
                "place", "entry"
            ),
        )
        .withColumn("field", field_kind(col("entry")))
    )
    # Count each record once: under its first field, or under a null field name if it has no fields.
    field_counts = materialize(
        fields.groupBy(*snapshot_keys, "field.field_name").agg(
            count_if(coalesce("place", lit(0)) == 0).alias("records"),
            *[
                count_if(col("field.kind") == json_type).alias(f"{json_type}_count")
                for json_type in _JSON_TYPES
            ],
        )
    )
    snapshots = field_counts.groupBy(*snapshot_keys).agg(
        F.sum("records").alias("record_count")
    )
    field_names = field_counts.select("dataset", "field_name").dropna().distinct()
    signature = array(*[col(name) > 0 for name in ["absent_count", *type_count_cols]])
    previous_signature = lag(signature).over(
        Window.partitionBy("dataset", "field_name").orderBy("process_date")
    )
    return (
        snapshots.join(field_names, "dataset")
        .join(field_counts, [*snapshot_keys, "field_name"], "left")
        .fillna(0, type_count_cols)
        .withColumn(
            "absent_count", col("record_count") - sum_columns(map(col, type_count_cols))
        )
        .withColumn("drifted", coalesce(signature != previous_signature, lit(False)))
        .select(
            *snapshot_keys, "field_name", "absent_count", *type_count_cols, "drifted"
        )
    )


def diff_snapshots(objects: DataFrame) -> DataFrame:
    """Return the sales ``inserted``, ``changed`` or ``deleted`` between consecutive archived snapshots.

    Records are deduplicated per key and date, then all dates are compared in a single pass over each key.
    The snapshot list has at most one row per day, so it is broadcast.
    """
    sales_objects = zone_objects(
        repartition_across_cores(objects, "object_key"), LANDING, SALES
    )
    date_window = Window.orderBy("process_date")
    snapshots = (
        sales_objects.groupBy("process_date")
        .agg(count("record_count").alias("readable_objects"))
        .filter(col("readable_objects") > 0)
        .withColumn("previous_pull", lag("process_date").over(date_window))
        .withColumn("next_pull", lead("process_date").over(date_window))
    )
    keyed_records = parse_object_records(sales_objects, SALES).filter(
        col(SALES.key).isNotNull()
    )
    values = struct(*[name for name in SALES.fields if name != SALES.key])
    key_window = Window.partitionBy(SALES.key).orderBy("process_date")
    in_previous_snapshot = lag("process_date").over(key_window) == col("previous_pull")
    versions = (
        first_per_key(keyed_records, ["process_date", SALES.key], RECORD_ORDER)
        .select("process_date", SALES.key, values.alias("now"))
        .join(broadcast(snapshots), "process_date")
        .withColumn("before", when(in_previous_snapshot, lag("now").over(key_window)))
        .withColumn(
            "is_last",
            ~lead("process_date").over(key_window).eqNullSafe(col("next_pull")),
        )
    )

    def build_event(
        date_col: str,
        previous_date_col: str,
        change_type: Column,
        old: Column,
        new: Column,
    ) -> Column:
        return struct(
            col(date_col).alias("process_date"),
            col(previous_date_col).alias("previous_date"),
            SALES.key,
            change_type.alias("change_type"),
            old.alias("old_amt"),
            new.alias("new_amt"),
        )

    upsert_type = when(col("before").isNull(), "inserted").when(
        col("before") != col("now"), "changed"
    )
    events = array(
        build_event(
            "process_date",
            "previous_pull",
            upsert_type,
            col("before.sale_amt"),
            col("now.sale_amt"),
        ),
        build_event(
            "next_pull",
            "process_date",
            when(col("is_last"), "deleted"),
            col("now.sale_amt"),
            lit(None),
        ),
    )
    return versions.select(inline(events)).dropna(
        subset=["previous_date", "change_type"]
    )


def zone_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source schema drift by tracking each dataset's fields and JSON types across process dates."""
    return detect_schema_drift(Extract(spark, data_dir).objects())


def zone_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture inserted, changed and deleted sales by comparing consecutive archived snapshots."""
    return diff_snapshots(Extract(spark, data_dir).objects())
