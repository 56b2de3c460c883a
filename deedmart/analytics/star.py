"""Star schema joins and data marts for reporting tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lag,
    lit,
)

from deedmart.feeds import PARCEL_COLUMN, POSITION_COLUMN
from deedmart.functions.amounts import null_to_zero, positive, safe_divide, total
from deedmart.operators.quantiles import Distribution
from deedmart.operators.skew import null_safe_join, lookup_join
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize
from deedmart.warehouse.calendar import with_date_key
from deedmart.warehouse.dimensions import (
    TYPE_COLUMNS,
    build_property_dimension,
    room_totals,
    build_sales_type_dimension,
)
from deedmart.warehouse.fact import SURROGATE_KEY, with_type_key
from deedmart.warehouse.market import Market

MART_PROPERTY_COLUMNS = (
    "property_class_type_dsc",
    "property_street_nbr_name_text",
    "property_unit_nbr",
    "property_city_name",
    "property_zip_code",
    "lot_size_qty",
)


def aggregate_sales_by_year_and_class(
    fact: DataFrame,
    dates: DataFrame,
    properties: DataFrame,
    classes: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate sale counts and amounts from the fact table by calendar year and property class.

    Duplicate date and property keys resolve to their minimum value, so no sale is double-counted. ``key_source``
    is a cheaper DataFrame than ``fact`` to scan for hot property keys.
    """
    class_key = "property_class_type_key"
    property_classes = properties.groupBy("property_key").agg(
        F.min(class_key).alias(class_key)
    )
    fact_with_year = lookup_join(
        fact,
        _deduplicate_dates(dates, "cal_year"),
        ["sale_date_key"],
        spread_by="sales_history_key",
    )
    return (
        lookup_join(
            fact_with_year,
            property_classes,
            ["property_key"],
            spread_by="sales_history_key",
            key_source=key_source,
        )
        .groupBy("cal_year", class_key)
        .agg(
            count("*").alias("sale_count"),
            count("sale_amt").alias("amount_count"),
            total("sale_amt").alias("amount_sum"),
        )
        .join(classes.select(class_key, "property_class_type_dsc"), class_key, "left")
        .select(
            "cal_year",
            class_key,
            "property_class_type_dsc",
            "sale_count",
            "amount_count",
            "amount_sum",
        )
        .withColumn("amount_mean", safe_divide(col("amount_sum"), col("amount_count")))
    )


def sales_by_year_zip_and_type(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Query the star schema for sale and distinct property counts, total and exact median amount, and mean bedrooms."""
    sales = fact = read_table("fact_sales")
    zip_code = F.min("property_zip_code").alias("property_zip_code")
    for dimension in (
        _deduplicate_dates(read_table("dim_sale_date"), "cal_year"),
        read_table("dim_sales_type").select("sales_type_key", "sales_type_code"),
        read_table("dim_property").groupBy("property_key").agg(zip_code),
        room_totals(read_table("dim_dwellings_interior")),
    ):
        sales = lookup_join(
            sales,
            dimension,
            dimension.columns[:1],
            spread_by=SURROGATE_KEY,
            key_source=fact,
        )

    group_cols = ["cal_year", "property_zip_code", "sales_type_code"]
    sales = materialize(
        sales.select(*group_cols, "property_key", "sale_amt", "bedroom_cnt")
    )
    totals = sales.groupBy(*group_cols).agg(
        count("*").alias("sale_count"),
        count_distinct("property_key").alias("property_count"),
        total("sale_amt").alias("amount_sum"),
        avg("bedroom_cnt").alias("mean_bedrooms"),
    )
    medians = Distribution(sales, group_cols, "sale_amt").quantiles({"median_amt": 0.5})
    return null_safe_join(totals, medians, group_cols, "left").select(
        *totals.columns[:-1], col("median_amt").cast("double"), "mean_bedrooms"
    )


def price_measures() -> list[Column]:
    """Return the aggregate expressions over sales or fact rows that :func:`compute_type_mix_by_quarter` rolls up."""
    return [
        count("*").alias("sale_count"),
        count_if(positive("sale_amt").isNull()).alias("unpriced_count"),
        F.sum(positive("sale_amt")).alias("amount_sum"),
    ]


def compute_type_mix_by_quarter(
    daily_totals: DataFrame, dates: DataFrame, types: DataFrame
) -> DataFrame:
    """Compute each sale type's count, unpriced count, sum of positive amounts and share of sales per calendar quarter.

    ``daily_totals`` holds the fact table's :func:`price_measures` by ``sale_date_key`` and ``sales_type_key``.
    """
    quarter_cols = ("cal_year", "cal_quarter")
    quarterly_totals = (
        daily_totals.join(
            _deduplicate_dates(dates, *quarter_cols), "sale_date_key", "left"
        )
        .groupBy(*quarter_cols, "sales_type_key")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("unpriced_count").alias("unpriced_count"),
            null_to_zero(F.sum("amount_sum")).alias("amount_sum"),
        )
        .withColumn(
            "sale_share",
            col("sale_count")
            / F.sum("sale_count").over(Window.partitionBy(*quarter_cols)),
        )
    )
    return quarterly_totals.join(types, "sales_type_key", "left").select(
        *quarter_cols,
        "sales_type_key",
        *TYPE_COLUMNS,
        "sale_count",
        "unpriced_count",
        "amount_sum",
        "sale_share",
    )


def cube_by_year_city_and_type(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Aggregate sales, distinct properties and amounts for all eight grouping sets of year, city and sale type.

    ``total_level`` is the grouping ID: it adds 4 if year is rolled up, 2 for city and 1 for type. To avoid
    expanding the sales eightfold, only the finest-grain totals are cubed. Each property is flagged once per year,
    once per type and once overall, and belongs to one city, so summing the flags gives exact distinct counts.
    """
    year_col = "sale_year"
    city_col = "property_city_name"
    type_col = "sales_type_code"
    previous_year = lag(year_col).over(
        Window.partitionBy("property_key").orderBy(year_col)
    )
    previous_type = lag(type_col).over(
        Window.partitionBy("property_key").orderBy(type_col)
    )
    distinct_flags = {
        "in_both": lit(True),
        "in_year": ~previous_year.eqNullSafe(col(year_col)),
        "in_kind": ~previous_type.eqNullSafe(col(type_col)),
        "overall": previous_year.isNull(),
    }
    base_totals = (
        sales.groupBy("property_key", year_col, type_col)
        .agg(count("*").alias("sales"), F.sum("sale_amt").alias("amount"))
        .join(properties.select("property_key", city_col), "property_key", "left")
        .withColumns(distinct_flags)
        .groupBy(year_col, city_col, type_col)
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("amount").alias("amount"),
            *[
                count_if(col(flag) & col("property_key").isNotNull()).alias(flag)
                for flag in distinct_flags
            ],
        )
    )
    distinct_properties = array(*map(F.sum, distinct_flags))[
        2 * grouping(year_col) + grouping(type_col)
    ]
    return (
        base_totals.cube(year_col, city_col, type_col)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("sales").alias("sale_count"),
            distinct_properties.alias("property_count"),
            total("amount").alias("amount_sum"),
        )
        .select(
            "total_level",
            year_col,
            city_col,
            type_col,
            "sale_count",
            "property_count",
            "amount_sum",
        )
    )


def denormalize_sales(market: Market) -> DataFrame:
    """Return one row per sale with its type, its property's class and address, and its parcel's room totals."""
    sales_with_rooms = market.with_parcel(market.sales, room_totals(market.interiors))
    return market.with_property(sales_with_rooms, *MART_PROPERTY_COLUMNS).select(
        "sales_history_key",
        "property_key",
        PARCEL_COLUMN,
        "sale_day",
        "sale_year",
        "sales_type_dsc",
        "sale_amt",
        *MART_PROPERTY_COLUMNS,
        "bedroom_cnt",
        "bathroom_cnt",
    )


def _deduplicate_dates(dates: DataFrame, *columns: str) -> DataFrame:
    return dates.groupBy("sale_date_key").agg(
        *[F.min(name).alias(name) for name in columns]
    )


def star_sales_by_year_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions and report sales by year and property class."""
    market = Market(spark, data_dir)
    dates, classes = market.dates, market.classes
    properties = build_property_dimension(market.properties, classes)
    return aggregate_sales_by_year_and_class(
        with_date_key(market.sales, dates), dates, properties, classes, market.sale_keys
    )


def star_sales_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sale type's share of sales and number of unpriced sales per calendar quarter."""
    market = Market(spark, data_dir)
    # Both dimension keys depend only on a sale's day and type, so aggregate to daily totals before the lookups.
    by_day = market.sales.groupBy("sale_day", *TYPE_COLUMNS)
    daily_totals = materialize(
        by_day.agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN), *price_measures())
    )
    dates = market.dates
    types = build_sales_type_dimension(daily_totals)
    return compute_type_mix_by_quarter(
        with_date_key(with_type_key(daily_totals, types), dates), dates, types
    )


def sales_wide_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one wide table of sales with type, address, class and room totals for reporting tools.

    Each file is sorted by day to enable data skipping for date range queries. The sort needs no extra shuffle.
    """
    mart = denormalize_sales(Market(spark, data_dir)).sortWithinPartitions("sale_day")
    return Lake(spark, root).analytics.replace("sales_wide_mart", mart)


def sales_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish totals and subtotals by year, city and sale type for dashboards."""
    market = Market(spark, data_dir)
    cube = cube_by_year_city_and_type(market.sales, market.properties)
    return Lake(spark, root).analytics.replace("sales_cube", cube)
