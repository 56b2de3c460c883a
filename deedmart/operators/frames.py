"""DataFrame schema and column utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit


def named(column: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (col(name) if name in existing_cols else lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        ]
    )


def count_non_nulls(df: DataFrame) -> dict[str, int]:
    """Count the non-null values in each column in a single pass."""
    counts = df.agg(*[count(named(name)) for name in df.columns]).first()
    return dict(zip(df.columns, counts, strict=True))
