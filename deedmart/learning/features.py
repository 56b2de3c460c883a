"""Feature engineering shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from deedmart.feeds import BATHROOM_COLUMNS, PARCEL_COLUMN
from deedmart.functions.amounts import sum_columns
from deedmart.warehouse.market import Market

SIZE_COLUMNS = {
    "finished_area": ("finished_area_square_feet_qty",),
    "bedrooms": ("bedroom_cnt",),
    "bathrooms": BATHROOM_COLUMNS,
}


def is_held_out() -> Column:
    """Return whether a sale is in the 20% holdout set used for model evaluation."""
    return col("sales_history_key") % 5 == 0


def compute_dwelling_sizes(interiors: DataFrame) -> DataFrame:
    """Sum finished area, bedrooms and bathrooms per parcel, treating null and negative values as 0."""
    return interiors.groupBy(PARCEL_COLUMN).agg(
        *[
            F.sum(sum_columns(greatest(column, lit(0)) for column in columns)).alias(
                name
            )
            for name, columns in SIZE_COLUMNS.items()
        ]
    )


def build_sale_features(market: Market, sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null key, enriched with property attributes and dwelling sizes."""
    keyed_sales = sales.filter(col("sales_history_key").isNotNull())
    sales_with_sizes = market.with_parcel(
        keyed_sales, compute_dwelling_sizes(market.interiors)
    )
    return market.with_property(
        sales_with_sizes, "property_zip_code", "property_class_type_dsc", "lot_size_qty"
    )
