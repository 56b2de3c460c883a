"""Schemas and constraints for the six warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when

from deedmart.feeds import BATHROOM_COLUMNS, CLASSES
from deedmart.operators.frames import get_string_columns

# Maximum length of a value in a string column, in code points.
MAX_TEXT_LENGTH = 255


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's name, primary key and columns."""

    name: str
    key: str
    fields: Mapping[str, str]


DIM_SALE_DATE = TableSchema(
    "dim_sale_date",
    key="sale_date_key",
    fields={
        "sale_date_key": "int",
        "sale_date": "date",
        **dict.fromkeys(
            ("cal_year", "cal_month", "cal_day", "cal_weekday", "cal_quarter"), "int"
        ),
    },
)

DIM_SALES_TYPE = TableSchema(
    "dim_sales_type",
    key="sales_type_key",
    fields={
        "sales_type_key": "int",
        "sales_type_code": "string",
        "sales_type_dsc": "string",
    },
)

DIM_INTERIOR = TableSchema(
    "dim_dwellings_interior",
    key="improvement_interior_key",
    fields={
        "improvement_interior_key": "bigint",
        "real_estate_property_code": "bigint",
        "dwelling_key": "bigint",
        "base_area_square_feet_qty": "int",
        "bedroom_cnt": "int",
        "finished_area_square_feet_qty": "int",
        **dict.fromkeys(BATHROOM_COLUMNS, "int"),
        "floor_nbr": "string",
        "floor_key": "bigint",
        "expiration_date": "date",
        "effective_date": "date",
        "dwellings_interior_sur_key": "bigint",
    },
)

DIM_CLASS = TableSchema("dim_property_class", key=CLASSES.key, fields=CLASSES.fields)

DIM_PROPERTY = TableSchema(
    "dim_property",
    key="property_key",
    fields={
        "property_key": "bigint",
        "real_estate_property_code": "bigint",
        "legal_dsc": "string",
        "lot_size_qty": "int",
        "property_street_nbr_name_text": "string",
        "property_unit_nbr": "string",
        "property_city_name": "string",
        "property_zip_code": "string",
        "property_class_type_key": "bigint",
        "expiration_date": "date",
        "effective_date": "date",
        "property_sur_key": "bigint",
    },
)

FACT_SALES = TableSchema(
    "fact_sales",
    key="sales_history_key",
    fields={
        "etl_date": "date",
        "sales_history_sur_key": "bigint",
        "sales_history_key": "bigint",
        "real_estate_property_code": "bigint",
        "property_key": "bigint",
        "sales_type_key": "int",
        "sale_date_key": "int",
        "sale_amt": "decimal(18,2)",
    },
)

# In load order: the five dimensions, then the fact table.
STAR = (
    DIM_SALE_DATE,
    DIM_SALES_TYPE,
    DIM_INTERIOR,
    DIM_CLASS,
    DIM_PROPERTY,
    FACT_SALES,
)
STAR_TABLES = tuple(table.name for table in STAR)


def has_long_text(df: DataFrame) -> Column:
    """Check whether any string value in a row exceeds ``MAX_TEXT_LENGTH``."""
    length_checks = (length(name) > MAX_TEXT_LENGTH for name in get_string_columns(df))
    return reduce(or_, length_checks, lit(False))


def has_int32_overflow(df: DataFrame) -> Column:
    """Check whether any bigint value in a row would overflow a signed 32-bit integer column."""
    overflow_checks = (
        ~col(name).between(-(2**31), 2**31 - 1)
        for name, dtype in df.dtypes
        if dtype == "bigint"
    )
    return reduce(or_, overflow_checks, lit(False))


def constraint_violation_reason(df: DataFrame, schema: TableSchema) -> Column:
    """Return ``null_key`` or ``long_text`` for a row that violates a table constraint, otherwise null."""
    return when(col(schema.key).isNull(), "null_key").when(
        has_long_text(df), "long_text"
    )
