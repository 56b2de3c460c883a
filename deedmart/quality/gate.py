"""Declarative column tests and the quality gate that blocks publishing when one fails."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from deedmart.bulk import compute_bulk_summary
from deedmart.feeds import POSITION_COLUMN
from deedmart.operators.frames import union_all
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.dimensions import TYPE_COLUMNS
from deedmart.warehouse.market import Market

UNIQUE = "unique"

# Failure condition for each row-level test.
ROW_TESTS: dict[str, Callable[[Column], Column]] = {
    "not_null": lambda value: value.isNull(),
    "sale_amount": lambda value: value < 0,
}


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on a single column of a model.

    ``name`` is ``unique``, a key of :data:`ROW_TESTS`, or a custom test whose failure condition is ``fails_if``.
    """

    model: str
    column: str
    name: str
    fails_if: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if (self.name in (UNIQUE, *ROW_TESTS)) == (self.fails_if is not None):
            raise ValueError(
                f"the test {self.name!r} must be either built in or given with a condition"
            )

    def fails_row(self) -> Column:
        """Return a non-null boolean column that is true for rows failing this row-level test."""
        return coalesce(
            (self.fails_if or ROW_TESTS[self.name])(col(self.column)), lit(False)
        )

    def failures_in_group(self) -> Column:
        """Return an aggregate counting failures per group. ``unique`` requires grouping by the tested column."""
        if self.name == UNIQUE:
            return (count(self.column) > 1).cast("bigint")
        return count_if(self.fails_row())


FACT_TESTS = (
    ColumnTest("fact_sales", "sales_history_key", UNIQUE),
    ColumnTest("fact_sales", "sales_history_key", "not_null"),
    ColumnTest("fact_sales", "sale_amt", "sale_amount"),
)


class QualityGateError(RuntimeError):
    """Raised when at least one data quality test fails."""

    def __init__(self, message: str, failures: int) -> None:
        super().__init__(message)
        self.failures = failures


def fails_row_test(tests: Sequence[ColumnTest]) -> Column:
    """Return a non-null boolean column that is true for rows failing any row-level test in ``tests``."""
    return reduce(
        or_, (test.fails_row() for test in tests if test.name != UNIQUE), lit(False)
    )


def build_gate_report(
    read_model: Callable[[str], DataFrame], tests: Sequence[ColumnTest] = FACT_TESTS
) -> DataFrame:
    """Return one row per test with ``failures``, ``passed`` and ``gate_open`` (true if all tests passed).

    ``unique`` counts duplicated non-null values; the other tests count failing rows. A model's row-level tests
    share a scan with its first uniqueness test. The tests are evaluated eagerly.
    """
    failure_counts = []
    for model in dict.fromkeys(test.model for test in tests):
        unique_tests = [
            test for test in tests if test.model == model and test.name == UNIQUE
        ]
        row_tests = [
            test for test in tests if test.model == model and test.name != UNIQUE
        ]
        df = read_model(model)
        failure_counts.append(_count_failures(df, unique_tests[:1] + row_tests))
        failure_counts.extend(_count_failures(df, [test]) for test in unique_tests[1:])
    results = union_all(failure_counts).withColumn("passed", col("failures") == 0)
    summary = results.agg(
        collect_list(struct("*")).alias("results"),
        bool_and("passed").alias("gate_open"),
    )
    return compute_bulk_summary(summary.select(inline("results"), "gate_open"))


def enforce_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any test in a :func:`build_gate_report` result failed."""
    if failed := report.filter(~col("passed")).collect():
        details = "; ".join(
            f"{r.test_name} on {r.model}.{r.column_name} has {r.failures} failures"
            for r in failed
        )
        raise QualityGateError(details, sum(result.failures for result in failed))


def find_failing_sales(sales: DataFrame) -> DataFrame:
    """Return one row per sale and failed test. ``sales`` must have one row per key and a ``fact_rows`` count."""

    def fails_test(test: ColumnTest) -> Column:
        is_duplicate = col(test.column).isNotNull() & (col("fact_rows") > 1)
        return is_duplicate if test.name == UNIQUE else fails_row_test([test])

    failed_tests = array(*[when(fails_test(test), test.name) for test in FACT_TESTS])
    return (
        sales.withColumn("test_name", explode(failed_tests))
        .filter(col("test_name").isNotNull())
        .select(
            "test_name",
            "sales_history_key",
            col("fact_rows").alias("failing_rows"),
            "sale_amt",
        )
    )


def _count_failures(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    group_failures = df.groupBy(
        *[test.column for test in tests if test.name == UNIQUE]
    ).agg(
        *[
            test.failures_in_group().alias(f"_failures_{index}")
            for index, test in enumerate(tests)
        ]
    )
    results = [
        struct(
            lit(test.model).alias("model"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            coalesce(F.sum(f"_failures_{index}"), lit(0)).alias("failures"),
        )
        for index, test in enumerate(tests)
    ]
    return group_failures.agg(array(*results).alias("results")).select(
        inline("results")
    )


def fact_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three fact table tests on the sales and report whether publishing can proceed."""
    return build_gate_report(lambda model: Market(spark, data_dir).sales)


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that fail the fact table tests when sales types are joined on code only.

    That join fans out to one row per description of a sale's code. The rows are counted without being generated.
    """
    sales = materialize(
        Market(spark, data_dir).sales.select(
            POSITION_COLUMN, "sales_history_key", "sale_amt", *TYPE_COLUMNS
        )
    )
    description_counts = sales.groupBy("sales_type_code").agg(
        count_distinct("sales_type_dsc").alias("fact_rows")
    )
    return find_failing_sales(
        lookup_join(
            sales,
            materialize(description_counts),
            ["sales_type_code"],
            spread_by=POSITION_COLUMN,
        )
    )
