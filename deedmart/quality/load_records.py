"""Load metadata: the profile and lineage of the six star schema tables, partitioned by run date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from deedmart.feeds import INTERIORS, PROPERTIES, SALES, to_ddl
from deedmart.operators.frames import conform_to_schema
from deedmart.quality.lineage import Dependency, iter_dependencies
from deedmart.quality.profiles import (
    MEASURES,
    count_nulls,
    profile_completeness,
    profile_numeric_columns,
)
from deedmart.session import create_local_df, run_concurrently
from deedmart.storage import files
from deedmart.storage.database import Database
from deedmart.storage.lake import Lake
from deedmart.storage.parquet import write_parquet
from deedmart.warehouse.declared import STAR_TABLES

_PROFILE_FIELDS = {
    **dict.fromkeys(("table_name", "column_name", "data_type"), "string"),
    **dict.fromkeys(("row_count", "null_count", "duplicate_count"), "bigint"),
    **dict.fromkeys(
        ("mean_value", "std_value", "min_value", "p25", "p50", "p75", "max_value"),
        "double",
    ),
}
_LINEAGE_FIELDS = dict.fromkeys(Dependency._fields, "string")
_PROFILED_TABLES = {
    "fact_sales": SALES,
    "dim_property": PROPERTIES,
    "dim_dwellings_interior": INTERIORS,
}


def write_load_metadata(
    lake: Lake, database: Database, run_date: date, full_profile: bool = False
) -> None:
    """Write the profile and lineage of the loaded tables, overwriting only the ``run_date`` partition.

    The default profile counts each column's rows and nulls in a single scan. A full profile adds exact duplicate
    counts and the distribution of the numeric measures, which requires shuffling every distinct value.
    """
    tables = {table: database.read(table) for table in STAR_TABLES}

    def build_profile() -> DataFrame:
        if not full_profile:
            return count_nulls(tables)
        measures = {
            table: tables[table].select(*MEASURES[feed])
            for table, feed in _PROFILED_TABLES.items()
        }
        return profile_completeness(tables).join(
            profile_numeric_columns(measures), ["table_name", "column_name"], "left"
        )

    def write_partition(name: str, df: DataFrame) -> None:
        write_parquet(df, lake.path(name, f"run_date={run_date}"))

    run_concurrently(
        lake.spark,
        [
            lambda: write_partition(
                "profiles", conform_to_schema(build_profile(), _PROFILE_FIELDS)
            ),
            lambda: write_partition(
                "lineage",
                create_local_df(
                    lake.spark, iter_dependencies(), to_ddl(_LINEAGE_FIELDS)
                ).coalesce(1),
            ),
        ],
    )


def read_profiles(lake: Lake) -> DataFrame:
    """Read the stored profiles, one row per run date, table and column."""
    return _read_load_metadata(lake, "profiles", _PROFILE_FIELDS)


def read_lineage(lake: Lake) -> DataFrame:
    """Read the stored lineage, one row per run date and column dependency."""
    return _read_load_metadata(lake, "lineage", _LINEAGE_FIELDS)


def _read_load_metadata(lake: Lake, name: str, fields: Mapping[str, str]) -> DataFrame:
    schema = {"run_date": "date", **fields}
    if not files.exists(lake.spark, lake.path(name)):
        return create_local_df(lake.spark, [], to_ddl(schema))
    return (
        lake.spark.read.schema(to_ddl(schema)).parquet(lake.path(name)).select(*schema)
    )
