"""Build the complete star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from deedmart.session import run_concurrently
from deedmart.warehouse.dimensions import (
    build_class_dimension,
    build_interior_dimension,
    build_property_dimension,
)
from deedmart.warehouse.fact import build_sales_tables


def build_star(
    sales: DataFrame,
    interiors: DataFrame,
    properties: DataFrame,
    classes: DataFrame,
    dim_date: DataFrame,
    run_date: date,
) -> dict[str, DataFrame]:
    """Build the six warehouse tables from the cleaned feeds, property classes and date dimension.

    The result is keyed by table name, in load order. Assigning surrogate keys scans sales and interiors more than
    once, so materialize large inputs first.
    """
    sales_tables, dim_interior = run_concurrently(
        sales.sparkSession,
        [
            lambda: build_sales_tables(sales, dim_date, run_date),
            lambda: build_interior_dimension(interiors, run_date),
        ],
    )
    return {
        "dim_sale_date": dim_date,
        "dim_sales_type": sales_tables["dim_sales_type"],
        "dim_dwellings_interior": dim_interior,
        "dim_property_class": build_class_dimension(classes),
        "dim_property": build_property_dimension(properties, classes),
        "fact_sales": sales_tables["fact_sales"],
    }
