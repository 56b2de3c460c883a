"""Incrementally maintained sales aggregates, where a correction replaces the sale's previous contribution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, trunc, when

from deedmart.feeds import SALES, to_ddl
from deedmart.functions.amounts import TOTAL_TYPE, null_to_zero
from deedmart.incremental.deliveries import UPDATE_METADATA_FIELDS, get_newer_updates
from deedmart.operators.frames import conform_to_schema
from deedmart.operators.skew import null_safe_join
from deedmart.sources.extract import Extract
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import releasing_scratch
from deedmart.warehouse.cleaning import clean, get_valid_updates


class RunningTotals:
    """Maintains ``sale_count`` and ``amount_sum`` per group, such as a month.

    ``group_fields`` maps the grouping columns to their types. A ledger table tracks each sale's contribution.
    Each batch first commits the changed contributions with their previous values, then updates only the affected
    groups. Totals are derived from ledger commits, so the next batch recovers from a failure between the two writes.
    """

    def __init__(self, lake: Lake, name: str, group_fields: Mapping[str, str]) -> None:
        self._cell = list(group_fields)
        self._contribution = {**group_fields, "sale_amt": "decimal(18,2)"}
        self._ledger_fields = {
            SALES.key: "bigint",
            **UPDATE_METADATA_FIELDS,
            **self._contribution,
            "replaced": f"struct<{to_ddl(self._contribution)}>",
        }
        totals_fields = {
            **group_fields,
            "sale_count": "bigint",
            "amount_sum": TOTAL_TYPE,
        }
        self._ledger = CommittedTable(
            lake.spark,
            lake.path(name, "ledger"),
            to_ddl(self._ledger_fields),
            [SALES.key],
        )
        self._totals = CommittedTable(
            lake.spark, lake.path(name, "totals"), to_ddl(totals_fields), self._cell
        )
        self._opening = CommittedTable(
            lake.spark, lake.path(name, "opening"), to_ddl(totals_fields)
        )

    def load(self, sales: DataFrame) -> None:
        """Initialize the totals from a full extract with one row per sale, unless already initialized."""
        self._commit(sales, 0)
        if self._totals.next_commit() == 1:
            self._opening.commit(self.read(), 0)

    @releasing_scratch()
    def apply(self, updates: DataFrame, commit_number: int | None = None) -> None:
        """Apply valid updates to the totals. Duplicate updates, stale updates and replayed commits are ignored."""
        commit_number = (
            self._ledger.next_commit() if commit_number is None else commit_number
        )
        previous_values = when(
            col("stored").isNotNull(),
            struct(*[f"stored.{name}" for name in self._contribution]),
        )
        self._commit(
            get_newer_updates(updates, self._ledger).withColumn(
                "replaced", previous_values
            ),
            commit_number,
        )

    def read(self) -> DataFrame:
        """Return the totals for groups with at least one sale."""
        return self._totals.read().filter(col("sale_count") > 0)

    def as_loaded(self) -> DataFrame:
        """Return the totals as of the initial load."""
        return self._opening.read()

    def _commit(self, contributions: DataFrame, commit_number: int) -> None:
        self._catch_up()
        self._ledger.commit(
            conform_to_schema(contributions, self._ledger_fields), commit_number
        )
        self._catch_up()

    def _catch_up(self) -> None:
        if (
            next_ledger_commit := self._ledger.next_commit()
        ) > self._totals.next_commit():
            self._move_totals(next_ledger_commit - 1)

    def _move_totals(self, commit_number: int) -> None:
        changes = self._ledger.read_commit(commit_number)
        additions = changes.select(*self._contribution, lit(1).alias("sign"))
        retractions = changes.filter(col("replaced").isNotNull()).select(
            "replaced.*", lit(-1).alias("sign")
        )
        signed_amount = when(col("sign") > 0, col("sale_amt")).otherwise(
            -col("sale_amt")
        )
        deltas = (
            additions.unionByName(retractions)
            .groupBy(*self._cell)
            .agg(
                F.sum("sign").alias("count_move"),
                F.sum(signed_amount).alias("amount_move"),
            )
        )
        updated_totals = null_safe_join(
            deltas, self._totals.read(), self._cell, "left"
        ).select(
            *self._cell,
            (coalesce("sale_count", lit(0)) + col("count_move")).alias("sale_count"),
            (null_to_zero("amount_sum") + null_to_zero("amount_move")).alias(
                "amount_sum"
            ),
        )
        self._totals.commit(updated_totals, commit_number)


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add ``sale_month``, the first day of each sale's month."""
    return sales.withColumn("sale_month", trunc("sale_day", "month"))


def monthly_totals_restate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply updates to the stored monthly totals and flag the months restated since the initial load."""
    extract = Extract(spark, data_dir)
    totals = RunningTotals(Lake(spark, root), "monthly_totals", {"sale_month": "date"})
    totals.load(with_sale_month(clean(extract.feed(SALES), SALES)))
    totals.apply(with_sale_month(get_valid_updates(extract.updates(SALES), SALES)))

    old_totals = totals.as_loaded().toDF("sale_month", "old_count", "old_amount")
    new_totals = totals.read().toDF("sale_month", "new_count", "new_amount")
    comparison = old_totals.join(new_totals, "sale_month", "full").fillna(0)
    return comparison.withColumn(
        "restated", expr("old_count != new_count or old_amount != new_amount")
    )
