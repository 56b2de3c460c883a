"""Tests that verify recorded lineage by perturbing one source field at a time and comparing the outputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial

import pytest

from deedmart.feeds import CLASSES, FEEDS, PARCEL_FEEDS, POSITION_COLUMN
from deedmart.jobs import get_job_sql
from deedmart.plans.publish import warehouse_models_refresh
from deedmart.plans.records import column_lineage
from deedmart.session import run_concurrently
from deedmart.sources.extract import CALENDAR, PULL_DATE, Extract
from deedmart.warehouse.calendar import build_date_dimension
from deedmart.warehouse.cleaning import clean
from deedmart.warehouse.declared import STAR_TABLES
from deedmart.warehouse.star import build_star
from tests.comparing import collect_sorted_rows, run_sql
from tests.extracts import make_edge_case_tables, write_extract

SOURCE_TABLES = (*(feed.table for feed in FEEDS), CALENDAR)


@pytest.fixture(scope="module")
def edges(spark, awkward_dir) -> list:
    return column_lineage(spark, awkward_dir).collect()


def star(spark, data_dir: str) -> dict:
    """Build the six star schema tables as the warehouse load does and return them as Arrow tables."""
    extract = Extract(spark, data_dir)
    cleaned_dfs = [clean(extract.feed(feed), feed) for feed in PARCEL_FEEDS]
    tables = build_star(
        *cleaned_dfs,
        extract.feed(CLASSES),
        build_date_dimension(extract.calendar()),
        PULL_DATE,
    )
    return {name: df.toArrow() for name, df in tables.items()}


def perturb_field(rows: list[dict], field: str) -> list[dict]:
    """Return the rows with ``field`` set to null, or inverted to reverse the order if it is a sort key."""
    return [
        row | {field: ~row[field] if field in (POSITION_COLUMN, CLASSES.key) else None}
        for row in rows
    ]


@pytest.mark.parametrize("source", SOURCE_TABLES)
def test_source_field_affects_only_tables_and_columns_in_its_lineage(
    spark, edges, awkward_dir, tmp_path, source
):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name in SOURCE_TABLES
    }
    fields = list(tables[source][0])
    perturbed_dirs = [
        write_extract(
            tmp_path / name, **tables | {source: perturb_field(tables[source], name)}
        )
        for name in fields
    ]
    before, *results = run_concurrently(
        spark,
        [partial(star, spark, data_dir) for data_dir in [awkward_dir, *perturbed_dirs]],
    )
    for field, after in zip(fields, results, strict=True):
        lineage_by_table = defaultdict(set)
        for edge in edges:
            if (edge.source_table, edge.source_field) == (source, field):
                lineage_by_table[edge.table_name].add(edge.column_name)

        assert {
            name
            for name in STAR_TABLES
            if collect_sorted_rows(after[name]) != collect_sorted_rows(before[name])
        } == set(lineage_by_table), field
        for name, columns in lineage_by_table.items():
            for column in set(before[name].column_names) - columns:
                assert Counter(after[name][column].to_pylist()) == Counter(
                    before[name][column].to_pylist()
                ), field


def test_lineage_lists_every_loaded_column_with_source_and_target_counts(
    edges, awkward_dir
):
    loaded_columns = {
        (e.table_name, e.column_name, e.data_type, e.loaded_rows, e.loaded_values)
        for e in edges
    }
    assert loaded_columns == set(
        collect_sorted_rows(run_sql(get_job_sql(warehouse_models_refresh), awkward_dir))
    )

    tables = make_edge_case_tables()
    for edge in (edge for edge in edges if edge.source_table):
        values = [row[edge.source_field] for row in tables[edge.source_table]]
        assert (edge.source_rows, edge.source_values) == (
            len(values),
            len(values) - values.count(None),
        )
