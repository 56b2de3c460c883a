"""Column-level lineage: the source fields and transformation steps each warehouse column depends on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from deedmart.feeds import (
    CLASSES,
    INTERIORS,
    PARCEL_COLUMN,
    POSITION_COLUMN,
    PROPERTIES,
    SALES,
    Feed,
)
from deedmart.sources.extract import CALENDAR
from deedmart.warehouse.declared import DIM_SALE_DATE
from deedmart.warehouse.dimensions import PROPERTY_COLUMNS, TYPE_COLUMNS


class Source(NamedTuple):
    """A source field and the transformation step that uses it. Constants have a step but no field."""

    table: str | None
    field: str | None
    step: str


class Dependency(NamedTuple):
    """A lineage edge. The source affects either the column's ``value`` or which ``rows`` the table contains."""

    table_name: str
    column_name: str
    affects: str
    source_table: str | None
    source_field: str | None
    step: str


def iter_dependencies() -> Iterator[Dependency]:
    """Yield the lineage edges for every column of the six star schema tables."""
    for table, (row_sources, columns) in _declare_lineage().items():
        for column, value_sources in columns.items():
            yield from (
                Dependency(table, column, "value", *source) for source in value_sources
            )
            yield from (
                Dependency(table, column, "rows", *source) for source in row_sources
            )


def _declare_lineage() -> dict[str, tuple[list[Source], dict[str, list[Source]]]]:
    """Map each table to the sources that determine its rows and the sources of each column's value."""
    calendar_sources = _build_sources(
        CALENDAR, ("sale_date_key", "sale_date"), "reject unusable days"
    )
    type_key_sources = _build_sources(
        SALES.table, (*TYPE_COLUMNS, POSITION_COLUMN), "number types by first sale"
    )
    class_sources = [
        Source(feed.table, "property_class_type_dsc", "look up class")
        for feed in (PROPERTIES, CLASSES)
    ]
    run_date_sources = [Source(None, None, "stamp run date")]
    return {
        "dim_sale_date": (
            calendar_sources,
            {
                **{
                    name: [Source(CALENDAR, name, "copy")]
                    for name in DIM_SALE_DATE.fields
                },
                "sale_date_key": [
                    Source(CALENDAR, "sale_date_key", "remove commas and cast")
                ],
                "sale_date": [Source(CALENDAR, "sale_date", "parse day")],
            },
        ),
        "dim_sales_type": (
            [
                *_get_cleaning_sources(SALES),
                *_build_sources(SALES.table, TYPE_COLUMNS, "keep distinct pairs"),
            ],
            {**_cleaned(SALES, TYPE_COLUMNS), "sales_type_key": type_key_sources},
        ),
        "dim_dwellings_interior": (
            _get_cleaning_sources(INTERIORS),
            {
                **_cleaned(INTERIORS, INTERIORS.fields),
                "expiration_date": [Source(None, None, "leave open-ended")],
                "effective_date": run_date_sources,
                "dwellings_interior_sur_key": [
                    Source(INTERIORS.table, POSITION_COLUMN, "number rows")
                ],
            },
        ),
        "dim_property_class": (
            [],
            {name: [Source(CLASSES.table, name, "copy")] for name in CLASSES.fields},
        ),
        "dim_property": (
            [*_get_cleaning_sources(PROPERTIES), *class_sources],
            {
                **_cleaned(PROPERTIES, PROPERTY_COLUMNS),
                "property_class_type_key": [
                    Source(CLASSES.table, "property_class_type_key", "copy"),
                    *class_sources,
                ],
                "property_class_type_code": [
                    Source(CLASSES.table, "property_class_type_code", "copy"),
                    *class_sources,
                ],
            },
        ),
        "fact_sales": (
            _get_cleaning_sources(SALES),
            {
                **_cleaned(
                    SALES, (SALES.key, PARCEL_COLUMN, "property_key", "sale_amt")
                ),
                "etl_date": run_date_sources,
                "sales_history_sur_key": [
                    Source(SALES.table, POSITION_COLUMN, "number rows")
                ],
                "sales_type_key": type_key_sources,
                "sale_date_key": [
                    Source(SALES.table, "sale_date", "look up day"),
                    *_build_sources(
                        CALENDAR, ("sale_date_key", "sale_date"), "look up day"
                    ),
                ],
            },
        ),
    }


def _build_sources(table: str, fields: Iterable[str], step: str) -> list[Source]:
    return [Source(table, field, step) for field in fields]


def _get_cleaning_sources(feed: Feed) -> list[Source]:
    return [
        *_build_sources(
            feed.table, ["sale_date"] if feed is SALES else [], "keep sales in period"
        ),
        *_build_sources(feed.table, (feed.key, POSITION_COLUMN), "keep first per key"),
        Source(feed.table, PARCEL_COLUMN, "reject invalid codes"),
    ]


def _cleaned(feed: Feed, columns: Iterable[str]) -> dict[str, list[Source]]:
    def get_cleaning_step(name: str) -> str:
        if name == PARCEL_COLUMN:
            return "trim and cast"
        return "fill null text" if feed.fields[name] == "string" else "copy"

    return {
        name: [Source(feed.table, name, get_cleaning_step(name))] for name in columns
    }
