"""Job discovery and lookup by name.

A job is a public function whose first parameters are ``(spark, data_dir)`` and that returns a DataFrame. If its
result can be expressed in plain SQL, a reference query in the DuckDB dialect is stored in the ``sql`` directory
of its package. The query documents the job, and the tests check the job's output against it.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "archive",
    "incremental",
    "streaming",
    "analytics",
    "learning",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"deedmart.{name}") for name in _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference SQL query over the extract tables, or None if it has none."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as the cleaned ``sales``, to a query."""
    shared_ctes = (
        resources.files("deedmart.warehouse") / "sql" / "shared_steps.sql"
    ).read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
