"""Column profiling: distributions, missing values, duplicates and frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_if,
    inline,
    length,
    lit,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from deedmart.bulk import compute_bulk_summary
from deedmart.feeds import (
    BATHROOM_COLUMNS,
    FEEDS,
    INTERIORS,
    PARCEL_COLUMN,
    POSITION_COLUMN,
    PROPERTIES,
    SALES,
)
from deedmart.operators.frames import named, count_non_nulls, union_all
from deedmart.operators.quantiles import Distribution
from deedmart.session import create_local_df
from deedmart.sources.extract import Extract
from deedmart.storage.lake import Lake
from deedmart.storage.parquet import write_parquet
from deedmart.warehouse.cleaning import clean

MEASURES = {
    SALES: ("sale_amt",),
    PROPERTIES: ("lot_size_qty",),
    INTERIORS: (
        "base_area_square_feet_qty",
        "finished_area_square_feet_qty",
        "bedroom_cnt",
        *BATHROOM_COLUMNS,
    ),
}

# The threshold is midway between the frequency that must be reported (1%) and the one that must not (0.5%).
# At this sketch size, the count error is below 0.1% of the row count.
FREQUENT_SHARE = 0.0075
FREQUENT_SKETCH_SIZE = 3_000


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each table's columns.

    Each table is scanned once. Deviations are taken from the median to avoid catastrophic cancellation on large values.
    """
    columns_df, unpivoted_df = _unpivot(tables, "double")
    distribution = Distribution(unpivoted_df, ["column_id"], "value")
    probabilities = {
        "min_value": 0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "max_value": 1,
    }
    quartiles_df = distribution.quantiles(probabilities)

    frequency = col("copies")
    count = col("value_count")
    deviation = col("value") - col("p50")
    sum_of_squares = (
        F.sum(frequency * deviation * deviation)
        - F.sum(frequency * deviation) ** 2 / count
    )
    # The quartiles are safe to broadcast: one row per column, regardless of table size.
    stats_df = (
        distribution.counts.join(broadcast(quartiles_df), "column_id")
        .groupBy(*quartiles_df.columns)
        .agg(
            (F.sum(frequency * col("value")) / count).alias("mean_value"),
            sqrt(try_divide(sum_of_squares, count - 1)).alias("std_value"),
        )
    )
    return (
        columns_df.join(stats_df, "column_id", "left")
        .fillna(0, ["value_count"])
        .select(
            "table_name",
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            *probabilities,
        )
    )


def profile_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, exact distinct and duplicate counts per column, plus blank count and max length for strings."""
    columns_df, unpivoted_df = _unpivot(tables, "string")
    value, frequency = col("value"), col("count")
    counts_df = (
        unpivoted_df.groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(when(value.isNotNull(), frequency - 1)).alias("duplicate_count"),
            F.sum(when(trim(value) == "", frequency)).alias("blank_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    common_metrics = ["row_count", "null_count", "distinct_count", "duplicate_count"]
    is_string = col("data_type") == "string"
    string_metrics = [
        when(is_string, col(name)).alias(name) for name in ("blank_count", "max_length")
    ]
    return compute_bulk_summary(
        columns_df.join(counts_df, "column_id", "left")
        .fillna(0, [*common_metrics, "blank_count"])
        .select(
            "table_name", "column_name", "data_type", *common_metrics, *string_metrics
        )
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for every column in a single aggregation grouped by table."""
    max_columns = max(len(df.columns) for df in tables.values())

    def build_null_flags(table: str, df: DataFrame) -> DataFrame:
        flags = [named(name).isNull() for name in df.columns] + [lit(False)] * (
            max_columns - len(df.columns)
        )
        return df.select(
            lit(table).alias("table_name"),
            *[flag.alias(f"_{i}") for i, flag in enumerate(flags)],
        )

    by_table = union_all(
        build_null_flags(table, df) for table, df in tables.items()
    ).groupBy("table_name")
    totals_df = by_table.agg(
        F.count("*"), *[count_if(f"_{i}") for i in range(max_columns)]
    )
    counts = dict.fromkeys(tables, [0] * (max_columns + 1)) | {
        table: totals for table, *totals in totals_df.collect()
    }
    report_rows = [
        (table, *column, counts[table][0], counts[table][position])
        for table, df in tables.items()
        for position, column in enumerate(df.dtypes, 1)
    ]
    schema = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint"
    return create_local_df(totals_df.sparkSession, report_rows, schema).coalesce(1)


def find_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each column's values with a frequency of about 1% or more, with approximate counts (one pass, no shuffle)."""
    top_k = int(1 / FREQUENT_SHARE) + 1
    sketches = [
        struct(
            lit(name).alias("column_name"),
            call_function(
                "approx_top_k", named(name), lit(top_k), lit(FREQUENT_SKETCH_SIZE)
            )
            .cast("array<struct<value_text: string, approx_count: bigint>>")
            .alias("values"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), array(*sketches).alias("sketches"))
        .select("row_count", inline("sketches"))
        .select("row_count", "column_name", inline("values"))
        .filter(
            col("value_text").isNotNull()
            & (col("approx_count") >= FREQUENT_SHARE * col("row_count"))
        )
        .drop("row_count")
    )


def write_without_null_columns(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` without its all-null columns and report which columns were kept.

    Always overwrites the previous output. If no columns remain, the output is a directory with no data files.
    """
    counts = count_non_nulls(df)
    if populated_columns := [
        named(column) for column, count in counts.items() if count
    ]:
        lake.store(name, df.select(*populated_columns))
    else:
        write_parquet(
            lake.spark.range(0).withColumn("part", lit(0)), lake.path(name), ["part"]
        )
    report_rows = [(column, count, count > 0) for column, count in counts.items()]
    return create_local_df(
        lake.spark,
        report_rows,
        "column_name string, non_null_count bigint, kept boolean",
    )


def _unpivot(
    tables: Mapping[str, DataFrame], value_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return column metadata keyed by ``column_id``, and ``(column_id, value)`` rows with values cast to one type."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        entries = [
            struct(
                lit(column_id).alias("column_id"),
                named(name).cast(value_type).alias("value"),
            )
            for column_id, name in enumerate(df.columns, len(column_metadata))
        ]
        unpivoted_dfs.append(df.select(inline(array(*entries))))
        column_metadata += [
            (column_id, table, *column)
            for column_id, column in enumerate(df.dtypes, len(column_metadata))
        ]
    schema = "column_id int, table_name string, column_name string, data_type string"
    return create_local_df(
        unpivoted_dfs[0].sparkSession, column_metadata, schema
    ), union_all(unpivoted_dfs)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine measures of the cleaned feeds: count, mean, standard deviation, min, max and exact quartiles."""
    extract = Extract(spark, data_dir)
    return profile_numeric_columns(
        {
            feed.table: clean(extract.feed(feed), feed).select(*columns)
            for feed, columns in MEASURES.items()
        }
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, missing values and duplicates for each column of the raw feeds."""
    extract = Extract(spark, data_dir)
    return profile_completeness(
        {feed.table: extract.table(feed.table).drop(POSITION_COLUMN) for feed in FEEDS}
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and placeholder values in the raw sales feed using approximate counts."""
    sales_df = Extract(spark, data_dir).feed(SALES)
    return find_frequent_values(
        sales_df, ["property_key", PARCEL_COLUMN, "sales_type_code", "sale_amt"]
    )


def drop_empty_columns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the raw sales feed without its all-null columns and report which columns were kept."""
    sales_df = Extract(spark, data_dir).table(SALES.table)
    return write_without_null_columns(
        Lake(spark, root), f"trimmed/{SALES.table}", sales_df
    )
