"""Helpers for comparing a job's output with the result of its reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deedmart.jobs import Job, get_job_sql, with_shared_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query against an extract and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def select(query: str, data_dir: str) -> list[tuple]:
    """Return the sorted rows of a query that may reference shared CTEs, such as the cleaned ``sales``."""
    return collect_sorted_rows(run_sql(with_shared_ctes(query), data_dir))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in an order that doesn't depend on floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, then by their float values, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(job: Job, result: DataFrame, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of the job's reference SQL."""
    assert_matches_statement(get_job_sql(job), result, data_dir)


def assert_matches_statement(query: str, result: DataFrame, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of ``query``."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
