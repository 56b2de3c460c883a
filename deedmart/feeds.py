"""Definitions and schemas of the four property register feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

# Only sales after this date are ingested and loaded.
SALES_AFTER = date(1980, 1, 1)

POSITION_COLUMN = "feed_pos"
PARCEL_COLUMN = "real_estate_property_code"
BATHROOM_COLUMNS = (
    "two_fixture_bathroom_cnt",
    "three_fixture_bathroom_cnt",
    "four_fixture_bathroom_cnt",
    "five_fixture_bathroom_cnt",
)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def source_name(column: str) -> str:
    """Convert a column name to its camelCase name in the source JSON, e.g. ``sale_amt`` to ``saleAmt``."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a property register feed.

    Attributes:
        dataset: Dataset name in the landing and working zones.
        table: Table name in an extract.
        endpoint: Last path segment of the feed URL.
        key: Natural key column. The source may contain duplicate or null keys.
        fields: Selected fields and their data types.
        updates_table: Extract table holding the feed's incremental updates, if any.
    """

    dataset: str
    table: str
    endpoint: str
    key: str
    fields: Mapping[str, str]
    updates_table: str | None = None

    @property
    def record_fields(self) -> dict[str, str]:
        """Schema of an ingested record: its position in the feed, followed by the feed's fields."""
        return {POSITION_COLUMN: "bigint", **self.fields}

    @property
    def update_fields(self) -> dict[str, str]:
        """Schema of an incremental update: its sequence number and fetch time, followed by the feed's fields."""
        return {"update_id": "bigint", "fetched_at": "timestamp_ntz", **self.fields}


SALES = Feed(
    dataset="sales",
    table="sales_history",
    endpoint="SalesHistory",
    key="sales_history_key",
    updates_table="sales_updates",
    fields={
        "sales_history_key": "bigint",
        "property_key": "bigint",
        "real_estate_property_code": "string",
        "sales_type_code": "string",
        "sales_type_dsc": "string",
        "sale_amt": "decimal(18,2)",
        "sale_date": "string",
    },
)

INTERIORS = Feed(
    dataset="dwellings_interior",
    table="dwelling_interiors",
    endpoint="ImprovementInterior",
    key="improvement_interior_key",
    updates_table="interior_updates",
    fields={
        "improvement_interior_key": "bigint",
        "real_estate_property_code": "string",
        "base_area_square_feet_qty": "int",
        "bedroom_cnt": "int",
        "finished_area_square_feet_qty": "int",
        **dict.fromkeys(BATHROOM_COLUMNS, "int"),
        "floor_nbr": "string",
        "floor_key": "bigint",
    },
)

CLASSES = Feed(
    dataset="property_class",
    table="property_classes",
    endpoint="PropertyClassType",
    key="property_class_type_key",
    fields={
        "property_class_type_key": "bigint",
        "property_class_type_code": "string",
        "property_class_type_dsc": "string",
    },
)

PROPERTIES = Feed(
    dataset="property",
    table="property_records",
    endpoint="Property",
    key="property_key",
    updates_table="property_updates",
    fields={
        "property_key": "bigint",
        "real_estate_property_code": "string",
        "property_class_type_code": "string",
        "property_class_type_dsc": "string",
        "legal_dsc": "string",
        "lot_size_qty": "int",
        "property_street_nbr_name_text": "string",
        "property_unit_nbr": "string",
        "property_city_name": "string",
        "property_zip_code": "string",
    },
)

FEEDS = (SALES, INTERIORS, CLASSES, PROPERTIES)

# Feeds that scale with the size of the register, have a parcel code and are cleaned before loading.
PARCEL_FEEDS = (SALES, INTERIORS, PROPERTIES)
