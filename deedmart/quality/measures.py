"""Control totals for reconciling the contents of stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    shiftright,
    struct,
)

from deedmart.functions.amounts import sum_columns, total
from deedmart.operators.frames import named, union_all
from deedmart.session import create_local_df


def summarise_tables(tables: Mapping[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Return one row of control totals per table.

    ``tables`` maps each table name to its DataFrame and its integer key column, or None for no key.
    The output columns are ``table_name``, ``column_count``, ``row_count``, ``key_count`` (distinct non-null keys),
    ``key_sum``, ``null_values``, ``text_chars`` and ``amount_sum`` (the sum of ``sale_amt``, if present).
    All tables share one aggregation, and Spark prunes the totals that the caller doesn't select.
    """
    row_metrics = union_all(
        df.select(
            lit(index).alias("table_index"),
            *build_row_metrics(dict(df.dtypes), key_col),
        )
        for index, (df, key_col) in enumerate(tables.values())
    )
    # Add a placeholder row with null metrics per table so that empty tables appear in the result.
    placeholders = create_local_df(
        row_metrics.sparkSession, zip(range(len(tables))), "table_index int"
    )
    totals = aggregate_metrics(
        row_metrics.unionByName(placeholders, allowMissingColumns=True), "table_index"
    )
    metadata = {
        "table_name": list(tables),
        "column_count": [len(df.columns) for df, _ in tables.values()],
    }
    summary = totals.withColumns(
        {name: lit(values)[col("table_index")] for name, values in metadata.items()}
    )
    return summary.drop("table_index")


def summarise_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with ``data_type``, the table's ``row_count`` and ``non_null_count``."""
    return union_all(_compute_column_metrics(name, df) for name, df in tables.items())


def build_row_metrics(fields: Mapping[str, str], key_col: str | None) -> list[Column]:
    """Build the per-row ``key``, ``nulls``, ``chars`` and ``amount`` expressions for the given schema."""
    string_cols = [name for name, dtype in fields.items() if dtype == "string"]
    return [
        (col(key_col) if key_col else lit(None)).cast("bigint").alias("key"),
        sum_columns(named(name).isNull().cast("int") for name in fields).alias("nulls"),
        sum_columns(
            coalesce(length(named(name)), lit(0)) for name in string_cols
        ).alias("chars"),
        (col("sale_amt") if "sale_amt" in fields else lit(None))
        .cast("decimal(18,2)")
        .alias("amount"),
    ]


def aggregate_metrics(row_metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the :func:`build_row_metrics` columns per group.

    Distinct keys are counted exactly using bitmaps that each cover 64 consecutive keys.
    For dense keys, this shuffles up to 64 times fewer rows than a plain distinct count.
    """
    bucket_totals = row_metrics.groupBy(*group_cols, shiftright("key", 6)).agg(
        expr("bit_count(bit_or(shiftleft(1L, int(key & 63))))").alias("key_count"),
        count("nulls").alias("row_count"),
        F.sum(col("key").cast("decimal(19,0)")).alias("key_sum"),
        F.sum("nulls").alias("null_values"),
        F.sum("chars").alias("text_chars"),
        F.sum("amount").alias("amount"),
    )
    metric_cols = ("row_count", "key_count", "key_sum", "null_values", "text_chars")
    return bucket_totals.groupBy(*group_cols).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols],
        total("amount").alias("amount_sum"),
    )


def _compute_column_metrics(table: str, df: DataFrame) -> DataFrame:
    metrics = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(named(name)).alias("non_null_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*metrics).alias("entries")).select(
        lit(table).alias("table_name"), inline("entries")
    )
