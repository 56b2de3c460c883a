"""Incremental updates to the sales table and the sales type dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from deedmart.bulk import bulk_work
from deedmart.feeds import POSITION_COLUMN, SALES, to_ddl
from deedmart.functions.dates import date_literal
from deedmart.incremental.deliveries import (
    UPDATE_METADATA_FIELDS,
    commit_with_new_keys,
    initialize_with_surrogate_keys,
    quarantine_invalid,
    get_newer_updates,
)
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch
from deedmart.warehouse.cleaning import clean, get_valid_updates
from deedmart.warehouse.dimensions import TYPE_COLUMNS, build_sales_type_dimension
from deedmart.warehouse.fact import SURROGATE_KEY

_VALUE_FIELDS = {
    "property_key": "bigint",
    "real_estate_property_code": "bigint",
    "sales_type_code": "string",
    "sales_type_dsc": "string",
    "sale_day": "date",
    "sale_amt": "decimal(18,2)",
}
_FIELDS = {
    SALES.key: "bigint",
    SURROGATE_KEY: "bigint",
    **_VALUE_FIELDS,
    "merge_action": "string",
    "etl_date": "date",
}


class MergedSales:
    """The persisted sales table, one row per key, tracking how and when each changed since the initial load.

    An updated sale keeps its initial values in the ``loaded`` struct, so the result is independent of how updates
    are batched: a sale that is changed and then reverted counts as unchanged.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        fields = {
            **_FIELDS,
            **UPDATE_METADATA_FIELDS,
            "loaded": f"struct<content: struct<{to_ddl(_VALUE_FIELDS)}>, etl_date: date>",
        }
        self._table = CommittedTable(
            lake.spark, lake.path("merged", "sales"), to_ddl(fields), [SALES.key]
        )

    def load(self, sales: DataFrame, run_date: date) -> None:
        """Load the cleaned sales from the full extract. No-op if the table is already loaded."""
        audit_columns = {
            "merge_action": lit("unchanged"),
            "etl_date": date_literal(run_date),
        }
        initialize_with_surrogate_keys(self._table, sales, SURROGATE_KEY, audit_columns)

    def merge(self, updates: DataFrame) -> None:
        """Upsert raw updates. The latest per sale overwrites all its values; stale and duplicate updates are ignored.

        Existing sales keep their surrogate key and new sales get the next available keys.
        """
        stored_snapshot = struct(
            struct(*[f"stored.{name}" for name in _VALUE_FIELDS]).alias("content"),
            "stored.etl_date",
        )
        is_initial_row = col("stored").isNotNull() & col("stored.update_id").isNull()
        baseline = when(is_initial_row, stored_snapshot).otherwise(col("stored.loaded"))
        is_unchanged = struct(*_VALUE_FIELDS) == baseline["content"]
        derived_columns = {
            SURROGATE_KEY: col("stored")[SURROGATE_KEY],
            "merge_action": when(baseline.isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated"),
            "etl_date": when(is_unchanged, baseline["etl_date"]).otherwise(
                to_date("fetched_at")
            ),
            "loaded": baseline,
        }

        @releasing_scratch()
        def commit_changes() -> None:
            newer_updates = get_newer_updates(
                get_valid_updates(updates, SALES), self._table
            )
            changes = materialize(
                newer_updates.withColumns(derived_columns).select(
                    *self._table.schema.names
                )
            )
            commit_with_new_keys(
                self._table, changes, SURROGATE_KEY, col(SURROGATE_KEY).isNull()
            )

        with bulk_work(self.lake.spark):
            run_concurrently(
                self.lake.spark,
                [commit_changes, lambda: quarantine_invalid(self.lake, SALES, updates)],
            )

    def read(self) -> DataFrame:
        """Return the current sales."""
        return self._table.read().select(*_FIELDS)

    def as_loaded(self) -> DataFrame | None:
        """Return the initially loaded sales with their rank in the feed as ``feed_pos``, or None after any merge."""
        return (
            self.read().withColumnRenamed(SURROGATE_KEY, POSITION_COLUMN)
            if self._table.next_commit() == 1
            else None
        )


class AppendOnlySalesTypes:
    """The persisted sales type dimension. It is append-only, so existing keys never change."""

    def __init__(self, lake: Lake) -> None:
        schema = "sales_type_code string, sales_type_dsc string, sales_type_key int, is_new boolean"
        self._table = CommittedTable(
            lake.spark, lake.path("merged", "sales_types"), schema
        )

    @releasing_scratch()
    def load(self, sales: DataFrame) -> None:
        """Load the sales types from the cleaned full extract. No-op if the table is already loaded."""
        if not self._table.next_commit():
            self._table.commit(
                build_sales_type_dimension(sales).withColumn("is_new", lit(False)), 0
            )

    @releasing_scratch()
    def merge(self, updates: DataFrame) -> None:
        """Append new sales types from the valid updates, assigning the next keys in arrival order."""
        incoming_types = (
            get_valid_updates(updates, SALES)
            .groupBy(*TYPE_COLUMNS)
            .agg(F.min("update_id").alias("update_id"))
        )
        new_types = incoming_types.join(self.read(), list(TYPE_COLUMNS), "anti")
        new_rows = build_sales_type_dimension(
            new_types, "update_id", self.read().count() + 1
        )
        self._table.commit(
            new_rows.withColumn("is_new", lit(True)), self._table.next_commit()
        )

    def read(self) -> DataFrame:
        """Return all sales types; ``is_new`` flags those added after the initial load."""
        return self._table.read()


def fact_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Upsert new and corrected sales into the sales table without a full reload."""
    extract = Extract(spark, data_dir)
    sales = MergedSales(Lake(spark, root))
    sales.load(clean(extract.feed(SALES), SALES), run_date)
    sales.merge(extract.updates(SALES))
    return sales.read()


def dim_sales_type_extend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append sales types first seen in updates to the dimension, preserving existing keys."""
    extract = Extract(spark, data_dir)
    sales_types = AppendOnlySalesTypes(Lake(spark, root))
    sales_types.load(clean(extract.feed(SALES), SALES))
    sales_types.merge(extract.updates(SALES))
    return sales_types.read()
