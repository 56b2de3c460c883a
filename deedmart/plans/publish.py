"""Publish pipeline: load the staging tables, rebuild the models, test them, and copy them to analytics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deedmart.bulk import bulk_work
from deedmart.operators.frames import union_all
from deedmart.plans.load import load_star
from deedmart.quality.gate import (
    FACT_TESTS,
    ColumnTest,
    QualityGateError,
    enforce_gate,
    fails_row_test,
    build_gate_report,
)
from deedmart.quality.measures import summarise_columns, summarise_tables
from deedmart.session import create_local_df
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.database import Database
from deedmart.storage.files import Journal
from deedmart.storage.lake import Lake
from deedmart.warehouse.declared import STAR_TABLES
from deedmart.warehouse.models import Model, build_models, resolve_build_order

log = logging.getLogger(__name__)

TASKS = ("load", "models", "tests", "copy")
SUCCESS = "success"
FAILED = "failed"
NOT_RUN = "upstream_failed"


def refresh_models(
    lake: Lake,
    models: Sequence[Model] = (),
    fact_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Fully refresh the six warehouse tables, then any additional ``models``.

    No table is modified if a staging table is missing.
    """
    lake.staging.require(STAR_TABLES)
    star_tables = {table: lake.staging.read(table) for table in STAR_TABLES}
    if fact_filter:
        star_tables["fact_sales"] = fact_filter(star_tables["fact_sales"])
    lake.warehouse.replace_all(star_tables)
    build_models(lake.warehouse, models)


def copy_to_analytics(lake: Lake) -> list[str]:
    """Copy every table in the warehouse catalog to the analytics database and return the table names.

    The previous tables remain visible to readers until all copies are written.
    """
    tables = lake.warehouse.tables()
    lake.warehouse.copy_to(lake.analytics, tables)
    return tables


class ConcurrentPublishError(RuntimeError):
    """Raised when another run has overwritten the tables written by this publish run."""


@dataclass(frozen=True)
class TaskResult:
    """A task's final state, its count of rows written or test failures, and its table writes."""

    state: str
    rows_written: int | None = None
    failures: int | None = None
    writes: Mapping[str, str] = field(default_factory=dict)


class Publication:
    """Runs the four publish tasks for a run date in order, without retries, stopping at the first failure.

    Task states are persisted to the lake after every task so that another session can resume the run.

    Args:
        load: Callable that populates the staging tables.
        models: Additional warehouse tables, built after the six star schema tables.
        tests: Tests that must pass in addition to the default fact table tests.
        set_aside: Whether to quarantine sales that fail a row-level test instead of loading them into the warehouse.
    """

    def __init__(
        self,
        lake: Lake,
        run_date: date,
        load: Callable[[], None],
        models: Sequence[Model] = (),
        tests: Sequence[ColumnTest] = (),
        set_aside: bool = False,
    ) -> None:
        self.lake = lake
        self.run_date = run_date
        self.models = [
            model for layer in resolve_build_order(models) for model in layer
        ]
        self.tests = (*FACT_TESTS, *tests)
        self._tables = (*STAR_TABLES, *(model.name for model in models))
        if unknown_models := {test.model for test in tests} - set(self._tables):
            raise ValueError(
                f"tests name unknown models: {', '.join(sorted(unknown_models))}"
            )
        self._load_staging = load
        self._set_aside = set_aside
        self._errors: list[Exception] = []
        self._journal = Journal(lake.spark, lake.path("runs", run_date.isoformat()))

    def run(self, until: str = "copy") -> bool:
        """Run the tasks from the load through ``until`` and return whether they all succeeded."""
        return self._run_tasks({}, until)

    def resume(self, until: str = "copy") -> bool:
        """Resume an incomplete run. The tests are always rerun before the copy.

        Completed load and models tasks are skipped unless another run has overwritten their tables.

        Raises:
            ConcurrentPublishError: If this run was fully published and another run has been published since.
        """
        completed = {
            task: result
            for task, result in self.results().items()
            if result.state == SUCCESS
        }
        if "copy" in completed:
            self._require_own("copy")
            return True
        reusable = (
            ("load", "models")
            if self._still_holds("models")
            else ("load",) if self._still_holds("load") else ()
        )
        return self._run_tasks({task: completed[task] for task in reusable}, until)

    def set_failing_sales_aside(self) -> None:
        """Move fact rows that fail a row-level test from the warehouse to quarantine.

        Raises:
            ConcurrentPublishError: If another run has overwritten the warehouse tables.
        """
        if "tests" not in self.results():
            raise RuntimeError(
                f"the publication of {self.run_date} has not got as far as its tests"
            )
        self._require_own("models")
        fact_df = self.lake.warehouse.read("fact_sales")
        if not fact_df.filter(self._sale_fails()).isEmpty():
            self.lake.warehouse.replace(
                "fact_sales", self._without_failing_sales(fact_df)
            )
            build_models(self.lake.warehouse, self.models)
            self._journal.update(
                {
                    "models": asdict(
                        _build_write_result(self.lake.warehouse, self._tables)
                    )
                }
            )

    def raise_errors(self) -> None:
        """Re-raise the latest task exception caught by this instance, if any. Test failures are not raised."""
        if self._errors:
            raise self._errors[-1]

    def results(self) -> dict[str, TaskResult]:
        """Return the persisted results of the tasks that have run."""
        return {
            task: TaskResult(**result) for task, result in self._journal.read().items()
        }

    def report(self) -> DataFrame:
        """Return one row per task with its persisted state."""
        results = self.results()
        rows = [
            (n, task, *astuple(results.get(task, TaskResult(NOT_RUN)))[:3])
            for n, task in enumerate(TASKS, 1)
        ]
        schema = "task_order int, task string, state string, rows_written bigint, failures bigint"
        return create_local_df(self.lake.spark, rows, schema)

    def _still_holds(self, task: str) -> bool:
        """Return whether the task completed and its output tables have not been overwritten since."""
        database = {
            "load": self.lake.staging,
            "models": self.lake.warehouse,
            "copy": self.lake.analytics,
        }[task]
        writes = self.results().get(task, TaskResult(NOT_RUN)).writes
        return bool(writes) and database.writes(writes) == writes

    def _require_own(self, task: str) -> None:
        if not self._still_holds(task):
            raise ConcurrentPublishError(
                f"another run has replaced the tables of the task {task} of {self.run_date}"
            )

    def _run_tasks(self, results: dict[str, TaskResult], until: str) -> bool:
        pending = [
            task for task in TASKS[: TASKS.index(until) + 1] if task not in results
        ]
        if pending:
            self._record(results)
        for task in pending:
            results[task] = self._attempt(task)
            self._record(results)
            log.info("task %s of %s ended: %s", task, self.run_date, results[task])
            if results[task].state != SUCCESS:
                return False
        return True

    def _attempt(self, task: str) -> TaskResult:
        task_fn = {
            "load": self._load,
            "models": self._models,
            "tests": self._tests,
            "copy": self._copy,
        }[task]
        try:
            with bulk_work(self.lake.spark):
                return task_fn()
        except QualityGateError as error:
            log.warning("publication of %s stopped: %s", self.run_date, error)
            return TaskResult(FAILED, failures=error.failures)
        except Exception as error:
            log.exception("task %s of %s failed", task, self.run_date)
            self._errors.append(error)
            return TaskResult(FAILED)

    def _load(self) -> TaskResult:
        self._load_staging()
        return _build_write_result(self.lake.staging, STAR_TABLES)

    def _models(self) -> TaskResult:
        refresh_models(
            self.lake,
            self.models,
            self._without_failing_sales if self._set_aside else None,
        )
        return _build_write_result(self.lake.warehouse, self._tables)

    def _tests(self) -> TaskResult:
        enforce_gate(build_gate_report(self.lake.warehouse.read, self.tests))
        return TaskResult(SUCCESS, failures=0)

    def _copy(self) -> TaskResult:
        copy_to_analytics(self.lake)
        return _build_write_result(self.lake.analytics, self._tables)

    def _sale_fails(self) -> Column:
        return fails_row_test(
            [test for test in self.tests if test.model == "fact_sales"]
        )

    def _without_failing_sales(self, fact_df: DataFrame) -> DataFrame:
        self.lake.quarantine(
            "fact_sales", self.run_date, fact_df.filter(self._sale_fails())
        )
        return fact_df.filter(~self._sale_fails())

    def _record(self, results: dict[str, TaskResult]) -> None:
        self._journal.write({task: asdict(result) for task, result in results.items()})


def _build_write_result(database: Database, tables: Sequence[str]) -> TaskResult:
    """Build the result of a task that wrote ``tables``. The row count only reads the file footers."""
    row_count = union_all(database.read(table).select() for table in tables).count()
    return TaskResult(SUCCESS, row_count, writes=database.writes(tables))


def _create_publish_run(
    spark: SparkSession, data_dir: str, root: str | None, run_date: date
) -> Publication:
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    return Publication(
        lake,
        run_date,
        lambda: load_star(lake, extract.feed, extract.calendar(), run_date),
    )


def publish_flow(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Run the publish pipeline, stopping at the first failure, and return the state of each task."""
    publish_run = _create_publish_run(spark, data_dir, root, run_date)
    publish_run.run()
    return publish_run.report()


def publish_flow_resume(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Quarantine the failing sales, resume a run that stopped at its tests, and return the published fact table.

    If the run has not reached its tests, or another run has overwritten its tables, it is first run through the tests.
    """
    publish_run = _create_publish_run(spark, data_dir, root, run_date)
    publish_run.resume(until="tests")
    publish_run.raise_errors()
    publish_run.set_failing_sales_aside()
    if not publish_run.resume():
        raise RuntimeError(
            f"publication of {run_date} still fails: {publish_run.results()}"
        )
    return publish_run.lake.analytics.read("fact_sales")


def warehouse_models_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the staging tables, rebuild the six models from them, and return per-column counts for each model."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    load_star(lake, extract.feed, extract.calendar(), run_date)
    refresh_models(lake)
    models = {table: lake.warehouse.read(table) for table in STAR_TABLES}
    return summarise_columns(models).withColumnRenamed("table_name", "model")


def analytics_copy(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Load the warehouse, copy all its tables to the analytics database, and reconcile each copy with its source."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, root)
    load_star(lake, extract.feed, extract.calendar(), run_date, lake.warehouse)
    tables = copy_to_analytics(lake)
    source_metrics = summarise_tables(
        {table: (lake.warehouse.read(table).select(), None) for table in tables}
    )
    target_metrics = summarise_tables(
        {table: (lake.analytics.read(table), None) for table in tables}
    )
    return source_metrics.select(
        "table_name", col("row_count").alias("source_rows")
    ).join(
        target_metrics.selectExpr(
            "table_name",
            "row_count as copied_rows",
            "column_count",
            "null_values",
            "text_chars",
        ),
        "table_name",
    )
