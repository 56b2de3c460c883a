"""Build the sales fact table. Each function scans the cleaned sales more than once, so materialize large inputs first."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from deedmart.feeds import PARCEL_COLUMN, POSITION_COLUMN
from deedmart.functions.dates import date_literal
from deedmart.operators.numbering import (
    BlockOffsets,
    position_to_block,
    number_rows,
    materialize_aggregate,
)
from deedmart.operators.skew import lookup_join
from deedmart.warehouse.calendar import with_date_key
from deedmart.warehouse.dimensions import (
    TYPE_COLUMNS,
    assign_type_keys,
    build_sales_type_dimension,
)

SURROGATE_KEY = "sales_history_sur_key"


def with_type_key(
    sales: DataFrame, dim_sales_type: DataFrame, on: Sequence[str] = TYPE_COLUMNS
) -> DataFrame:
    """Look up ``sales_type_key`` using the join keys in ``on``. A sale appears once per matching type."""
    return lookup_join(
        sales,
        dim_sales_type.select(*on, "sales_type_key"),
        on,
        spread_by=POSITION_COLUMN,
    )


def build_sales_tables(
    sales: DataFrame, dim_date: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Build ``dim_sales_type`` and ``fact_sales``.

    The fact table has one row per sale, with zero-based surrogate keys in feed order. Sales whose date is missing
    from the date dimension are kept with a null date key.
    """
    # Compute both the sales types and the per-block surrogate key offsets in a single pass over the sales.
    grouped_sales = sales.groupBy(
        position_to_block(sales, POSITION_COLUMN).alias("block"), *TYPE_COLUMNS
    )
    partial_totals = grouped_sales.agg(
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN), count("*").alias("sales")
    )
    grouping_sets = partial_totals.groupingSets(
        [["block"], TYPE_COLUMNS], "block", *TYPE_COLUMNS
    )
    totals = materialize_aggregate(
        grouping_sets.agg(
            F.min(POSITION_COLUMN).alias(POSITION_COLUMN), F.sum("sales").alias("sales")
        )
    )
    dim_sales_type = assign_type_keys(totals.filter("block is null"))
    block_offsets = BlockOffsets(
        sales,
        POSITION_COLUMN,
        totals.filter("block is not null").select("block", "sales"),
    )
    keyed_sales = block_offsets.number(
        with_type_key(sales, dim_sales_type), SURROGATE_KEY
    )
    return {
        "dim_sales_type": dim_sales_type,
        "fact_sales": _build_fact_rows(keyed_sales, dim_date, run_date),
    }


def build_sales_fact_by_code(
    sales: DataFrame, dim_date: DataFrame, run_date: date
) -> DataFrame:
    """Build the fact table by joining types on code only, so each sale fans out to one row per description of its code."""
    joined_df = with_type_key(
        sales, build_sales_type_dimension(sales), on=["sales_type_code"]
    )
    return _build_fact_rows(
        number_rows(joined_df, POSITION_COLUMN, SURROGATE_KEY, ties=["sales_type_key"]),
        dim_date,
        run_date,
    )


def _build_fact_rows(
    keyed_sales: DataFrame, dim_date: DataFrame, run_date: date
) -> DataFrame:
    return with_date_key(keyed_sales, dim_date).select(
        date_literal(run_date).alias("etl_date"),
        SURROGATE_KEY,
        "sales_history_key",
        PARCEL_COLUMN,
        "property_key",
        "sales_type_key",
        "sale_date_key",
        "sale_amt",
    )
