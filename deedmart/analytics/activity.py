"""Sales volume reports by period and location."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    month,
    months_between,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from deedmart.feeds import SALES_AFTER
from deedmart.functions.amounts import null_to_zero, total
from deedmart.functions.dates import decade, date_literal
from deedmart.functions.text import street_address
from deedmart.sources.extract import PULL_DATE
from deedmart.warehouse.market import Market

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def build_monthly_series(sales: DataFrame, group_col: str, end_date: date) -> DataFrame:
    """Build a monthly series per ``group_col`` from 1980 to ``end_date`` (exclusive), with trailing 12-month totals."""
    first_month = date_literal(SALES_AFTER.replace(day=1))
    last_month = date_literal((end_date - timedelta(days=1)).replace(day=1))
    monthly_totals = (
        sales.filter(col("sale_day") < date_literal(end_date))
        .groupBy(group_col, trunc("sale_day", "month").alias("month"))
        .agg(count("*").alias("count"), F.sum("sale_amt").alias("amount"))
    )
    # Fill gaps: each month with sales generates the empty months after it; the first also generates those before it.
    month_window = Window.partitionBy(group_col).orderBy("month")
    fill_range = {
        "from_month": when(row_number().over(month_window) == 1, first_month).otherwise(
            col("month")
        ),
        "to_month": coalesce(
            add_months(lead("month").over(month_window), -1), last_month
        ),
    }
    month_offsets = sequence(
        lit(0), months_between("to_month", "from_month").cast("int")
    )
    has_sales = col("sale_month") == col("month")
    series_window = Window.partitionBy(group_col).orderBy("sale_month")
    return (
        monthly_totals.withColumns(fill_range)
        .withColumn("step", explode(month_offsets))
        .withColumn("sale_month", add_months("from_month", "step"))
        .select(
            group_col,
            "sale_month",
            when(has_sales, col("count")).otherwise(0).alias("sale_count"),
            null_to_zero(when(has_sales, col("amount"))).alias("amount_sum"),
        )
        .withColumns(
            {
                "trailing_count": F.sum("sale_count").over(
                    series_window.rowsBetween(-11, 0)
                ),
                "trailing_amount": F.sum("amount_sum").over(
                    series_window.rowsBetween(-11, 0)
                ),
                "year_ago_count": lag("sale_count", 12).over(series_window),
            }
        )
    )


def compute_seasonality(sales: DataFrame) -> DataFrame:
    """Count sales per decade and calendar month, split by weekday. A ``seasonal_index`` of 1 is an average month."""
    weekday = F.weekday("sale_day")
    decade_total = F.sum("sale_count").over(Window.partitionBy("sale_decade"))
    return (
        sales.groupBy(
            decade(year("sale_day")).alias("sale_decade"),
            month("sale_day").alias("month_nbr"),
        )
        .agg(
            count("*").alias("sale_count"),
            *[
                count_if(weekday == index).alias(f"{name}_count")
                for index, name in enumerate(WEEKDAYS)
            ],
        )
        .withColumn("seasonal_index", 12 * col("sale_count") / decade_total)
    )


def compute_turnover(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute the share of each zip code's properties sold in each year.

    Sales are pre-aggregated to one row per property and year before the join to properties.
    """
    property_zips = properties.select("property_key", "property_zip_code")
    property_counts = property_zips.groupBy("property_zip_code").agg(
        count("*").alias("property_stock")
    )
    return (
        sales.groupBy("property_key", "sale_year")
        .count()
        .join(property_zips, "property_key")
        .groupBy("property_zip_code", "sale_year")
        .agg(F.sum("count").alias("sale_count"), count("*").alias("properties_sold"))
        .join(property_counts, "property_zip_code")
        .select(
            "property_zip_code",
            "sale_year",
            "property_stock",
            "sale_count",
            "properties_sold",
        )
        .withColumn("turnover_rate", col("properties_sold") / col("property_stock"))
    )


def aggregate_building_sales(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Aggregate sales per building: two or more properties with the same zip code and numbered street address."""
    property_totals = sales.groupBy("property_key").agg(
        count("*").alias("sales"),
        F.sum("sale_amt").alias("amount"),
        F.max("sale_day").alias("last_day"),
    )
    street = col("property_street_nbr_name_text")
    return (
        properties.filter(street.rlike(r"\A *[0-9]"))
        .join(property_totals, "property_key", "left")
        .groupBy("property_zip_code", street_address(street).alias("address"))
        .agg(
            count("*").alias("property_count"),
            coalesce(F.sum("sales"), lit(0)).alias("sale_count"),
            count("sales").alias("properties_sold"),
            total("amount").alias("amount_sum"),
            F.max("last_day").alias("last_sale_day"),
        )
        .filter(col("property_count") >= 2)
    )


def monthly_sales_trend(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Report a gap-filled monthly sales series per property class, with trailing 12-month totals."""
    market = Market(spark, data_dir)
    sales_with_class = market.with_property(market.sales, "property_class_type_dsc")
    return build_monthly_series(sales_with_class, "property_class_type_dsc", run_date)


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale counts by month and weekday for each decade."""
    return compute_seasonality(Market(spark, data_dir).sales)


def turnover_by_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the property turnover rate by zip code and year."""
    market = Market(spark, data_dir)
    return compute_turnover(market.sales, market.properties)


def building_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales per building, grouping units by street address with case and whitespace normalized."""
    market = Market(spark, data_dir)
    return aggregate_building_sales(market.sales, market.properties)
