"""Conform the star schema tables to their declared schemas, for stores that enforce key and length constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count_if, lit, row_number, when

from deedmart.feeds import CLASSES, PROPERTIES
from deedmart.operators.dedupe import first_per_key
from deedmart.operators.frames import conform_to_schema, union_all
from deedmart.plans.load import load_star, clean_and_quarantine_feed
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.lake import Lake
from deedmart.warehouse.declared import (
    DIM_PROPERTY,
    DIM_SALE_DATE,
    STAR,
    TableSchema,
    constraint_violation_reason,
)
from deedmart.warehouse.dimensions import build_property_dimension

REJECTION_REASONS = ("null_key", "long_text", "repeated_key")

# The calendar file may format the same key in two ways, and a property may match two classes. The other tables
# have one row per key by construction.
_TABLES_ALLOWING_DUPLICATE_KEYS = (DIM_SALE_DATE, DIM_PROPERTY)


def judge(
    df: DataFrame, table: TableSchema, check_duplicates: bool = False
) -> DataFrame:
    """Conform ``df`` to the table's declared schema and add a rejection ``reason``, which is null for valid rows.

    Missing columns are filled with nulls. With ``check_duplicates``, only the first valid row per key, ordered
    by all columns, is accepted.
    """
    conformed_df = conform_to_schema(df, table.fields)
    validated_df = conformed_df.withColumn(
        "reason", constraint_violation_reason(conformed_df, table)
    )
    if not check_duplicates:
        return validated_df
    rank = row_number().over(
        Window.partitionBy(table.key).orderBy("reason", *table.fields)
    )
    return validated_df.withColumn(
        "reason", coalesce("reason", when(rank > 1, "repeated_key"))
    )


def load_conformed_tables(
    lake: Lake, validated_dfs: Mapping[TableSchema, DataFrame], run_date: date
) -> list[DataFrame]:
    """Load valid rows into the conformed database, creating any missing tables.

    Rejected rows are quarantined intact, never truncated, and returned as one DataFrame per table.
    """

    def load_valid() -> None:
        for table in validated_dfs:
            lake.conformed.create_if_missing(table.name, table.fields)
        accepted_dfs = {
            table.name: df.filter("reason is null").drop("reason")
            for table, df in validated_dfs.items()
        }
        lake.conformed.replace_all(accepted_dfs)

    def quarantine_rejected(table: TableSchema) -> DataFrame:
        return lake.quarantine(
            f"{table.name}_conformed",
            run_date,
            validated_dfs[table].filter("reason is not null"),
        )

    return run_concurrently(
        lake.spark,
        [load_valid, *[partial(quarantine_rejected, table) for table in validated_dfs]],
    )[1:]


def dim_property_conformed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the properties into their declared schema, one row per key, with the lowest matching class key."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    properties_df = clean_and_quarantine_feed(
        lake, PROPERTIES, extract.feed(PROPERTIES), run_date
    )
    classes_df = first_per_key(
        extract.feed(CLASSES), ["property_class_type_dsc"], [CLASSES.key]
    )
    load_conformed_tables(
        lake,
        {
            DIM_PROPERTY: judge(
                build_property_dimension(properties_df, classes_df), DIM_PROPERTY
            )
        },
        run_date,
    )
    return lake.conformed.read(DIM_PROPERTY.name)


def declared_tables_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load all six tables, enforcing their declared key and length constraints; count loaded and rejected rows."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    load_star(lake, extract.feed, extract.calendar(), run_date)
    validated_dfs = {
        table: judge(
            lake.staging.read(table.name),
            table,
            table in _TABLES_ALLOWING_DUPLICATE_KEYS,
        )
        for table in STAR
    }
    rejected_dfs = load_conformed_tables(lake, validated_dfs, run_date)

    def summarise_load(table: TableSchema, rejected_df: DataFrame) -> DataFrame:
        return (
            lake.conformed.read(table.name)
            .unionByName(rejected_df, allowMissingColumns=True)
            .agg(
                lit(table.name).alias("table_name"),
                count_if(col("reason").isNull()).alias("loaded_rows"),
                *[
                    count_if(col("reason") == reason).alias(f"{reason}_rows")
                    for reason in REJECTION_REASONS
                ],
            )
        )

    return union_all(map(summarise_load, STAR, rejected_dfs))
