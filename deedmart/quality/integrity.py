"""Primary key, schema constraint and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from deedmart.bulk import compute_bulk_summary
from deedmart.feeds import (
    CLASSES,
    INTERIORS,
    PARCEL_COLUMN,
    PARCEL_FEEDS,
    PROPERTIES,
    SALES,
)
from deedmart.functions.amounts import total
from deedmart.operators.frames import union_all
from deedmart.session import create_local_df, run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.scratch import materialize
from deedmart.warehouse.calendar import build_date_dimension
from deedmart.warehouse.cleaning import clean
from deedmart.warehouse.declared import (
    STAR,
    TableSchema,
    has_long_text,
    has_int32_overflow,
)
from deedmart.warehouse.star import build_star


@dataclass(frozen=True)
class Relationship:
    """A foreign key relationship: every value of ``column`` in ``child`` should exist in ``parent``."""

    name: str
    child: str
    parent: str
    column: str


RELATIONSHIPS = (
    Relationship("sale_property", SALES.dataset, PROPERTIES.dataset, "property_key"),
    Relationship("sale_interior", SALES.dataset, INTERIORS.dataset, PARCEL_COLUMN),
    Relationship(
        "interior_property", INTERIORS.dataset, PROPERTIES.dataset, PARCEL_COLUMN
    ),
    Relationship(
        "property_class", PROPERTIES.dataset, CLASSES.dataset, "property_class_type_dsc"
    ),
)


def count_constraint_violations(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return one row counting a table's null keys, duplicate keys, oversized strings and int32 overflows."""
    key_counts = df.groupBy(col(schema.key).alias("key")).agg(
        F.count("*").alias("copies"),
        count_if(has_long_text(df)).alias("long_text"),
        count_if(has_int32_overflow(df)).alias("wide_integer"),
    )
    counts = {
        "row_count": F.sum("copies"),
        "null_keys": F.sum(when(col("key").isNull(), col("copies"))),
        "repeated_keys": count_if(col("key").isNotNull() & (col("copies") > 1)),
        "long_text_rows": F.sum("long_text"),
        "wide_integer_rows": F.sum("wide_integer"),
    }
    return key_counts.agg(
        lit(schema.name).alias("table_name"),
        lit(schema.key).alias("key_column"),
        *[coalesce(count, lit(0)).alias(name) for name, count in counts.items()],
    ).withColumn(
        "passed",
        expr("null_keys + repeated_keys + long_text_rows + wide_integer_rows = 0"),
    )


def count_orphans(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Count child rows, null foreign keys, orphan rows and distinct orphan keys for each relationship.

    Avoids a join by scanning each table once and counting child and parent rows per key. Evaluated eagerly.
    """

    def extract_keys(table: str, df: DataFrame) -> DataFrame:
        key_structs = [
            struct(
                lit(index).alias("link"),
                col(relationship.column).cast("string").alias("value"),
                lit(is_child).alias("is_child"),
            )
            for index, relationship in enumerate(relationships)
            for related_table, is_child in (
                (relationship.child, True),
                (relationship.parent, False),
            )
            if related_table == table
        ]
        return df.select(inline(array(*key_structs)))

    keys_df = union_all(extract_keys(table, df) for table, df in tables.items())
    relationship_ids = create_local_df(
        keys_df.sparkSession, zip(range(len(relationships))), "link int"
    )
    key_counts = (
        keys_df.unionByName(relationship_ids, allowMissingColumns=True)
        .groupBy("link", "value")
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    is_orphan = col("value").isNotNull() & (col("parents") == 0)
    names = lit([relationship.name for relationship in relationships])
    report = key_counts.groupBy(names[col("link")].alias("relationship")).agg(
        F.sum("children").alias("child_rows"),
        F.sum(when(col("value").isNull(), col("children")).otherwise(0)).alias(
            "null_refs"
        ),
        F.sum(when(is_orphan, col("children")).otherwise(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )
    return compute_bulk_summary(report)


def audit_class_lookup(properties: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the status of the lookup by description for each class code and description in ``properties``."""
    class_lookup = classes.groupBy("property_class_type_dsc").agg(
        F.count("*").alias("matches"),
        F.min("property_class_type_code").alias("listed_code"),
    )
    status = (
        when(col("matches").isNull(), "unmatched")
        .when(col("matches") > 1, "ambiguous")
        .when(col("listed_code") == col("property_class_type_code"), "ok")
        .otherwise("code_differs")
    )
    class_cols = ("property_class_type_code", "property_class_type_dsc")
    return (
        properties.groupBy(*class_cols)
        .agg(F.count("*").alias("property_count"))
        .join(class_lookup, "property_class_type_dsc", "left")
        .select(
            *class_cols,
            "property_count",
            coalesce("matches", lit(0)).alias("class_matches"),
            status.alias("status"),
        )
    )


def find_calendar_gaps(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the date ranges missing from the date dimension between the first and last sale, with sales totals.

    Sales are aggregated by day first, so the window functions process at most one row per day.
    """
    daily_totals = (
        sales.select(
            col("sale_day").alias("day"), lit(True).alias("is_sale"), "sale_amt"
        )
        .unionByName(
            dates.select(col("sale_date").alias("day"), lit(False).alias("is_sale")),
            True,
        )
        .groupBy("day")
        .agg(
            count_if("is_sale").alias("sales"),
            F.sum("sale_amt").alias("amount"),
            bool_and("is_sale").alias("is_missing"),
        )
    )
    sale_day = when(col("sales") > 0, col("day"))
    last_calendar_day = F.max(when(~col("is_missing"), col("day"))).over(
        Window.orderBy("day")
    )
    # Each interval is one day in the date dimension plus the missing days that follow it.
    intervals = (
        daily_totals.withColumn("covered", last_calendar_day)
        .groupBy("covered")
        .agg(
            F.sum(when(col("is_missing"), col("sales")).otherwise(0)).alias(
                "sale_count"
            ),
            total(when(col("is_missing"), col("amount"))).alias("amount_sum"),
            F.min(sale_day).alias("first_sale"),
            F.max(sale_day).alias("last_sale"),
        )
    )
    date_window = Window.orderBy("covered")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_sale = F.min("first_sale").over(full_window)
    last_sale = F.max("last_sale").over(full_window)
    bounds = {
        "gap_start": when(
            first_sale.isNotNull(), greatest(date_add("covered", 1), first_sale)
        ),
        "gap_end": least(date_sub(lead("covered").over(date_window), 1), last_sale),
    }
    return (
        intervals.withColumns(bounds)
        .filter(col("gap_start") <= col("gap_end"))
        .selectExpr(
            "gap_start",
            "gap_end",
            "datediff(gap_end, gap_start) + 1 as gap_days",
            "sale_count",
            "amount_sum",
        )
    )


def declared_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six star schema tables and validate their key, string length and integer range constraints."""
    extract = Extract(spark, data_dir)
    sales, interiors, properties = (
        clean(extract.feed(feed), feed) for feed in PARCEL_FEEDS
    )
    sales, interiors = run_concurrently(
        spark, [partial(materialize, sales), partial(materialize, interiors)]
    )
    dates = build_date_dimension(extract.calendar())
    tables = build_star(
        sales, interiors, properties, extract.feed(CLASSES), dates, PULL_DATE
    )
    return union_all(
        count_constraint_violations(tables[schema.name], schema) for schema in STAR
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales, interiors and properties whose foreign keys have no matching parent row."""
    extract = Extract(spark, data_dir)
    tables = {feed.dataset: clean(extract.feed(feed), feed) for feed in PARCEL_FEEDS}
    return count_orphans({**tables, CLASSES.dataset: extract.feed(CLASSES)})


def class_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties whose class lookup is unmatched, is ambiguous or conflicts with their own class code."""
    extract = Extract(spark, data_dir)
    return audit_class_lookup(
        clean(extract.feed(PROPERTIES), PROPERTIES), extract.feed(CLASSES)
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the calendar and count the sales left without a date key."""
    extract = Extract(spark, data_dir)
    return find_calendar_gaps(
        clean(extract.feed(SALES), SALES), build_date_dimension(extract.calendar())
    )
