"""Price levels and distributions. All functions expect sales with a positive amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, unix_date, when

from deedmart.feeds import POSITION_COLUMN
from deedmart.functions.amounts import safe_divide, total
from deedmart.operators.dedupe import top_per_key
from deedmart.operators.quantiles import Distribution
from deedmart.operators.skew import null_safe_join, lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.dimensions import sum_finished_areas, room_totals
from deedmart.warehouse.market import Market

ZIP_COLUMN = "property_zip_code"
CLASS_COLUMN = "property_class_type_dsc"


def compute_median_growth(sales: DataFrame) -> DataFrame:
    """Compute the exact median amount per zip code and year, and its ratio to the previous calendar year's median."""
    medians = Distribution(sales, [ZIP_COLUMN, "sale_year"], "sale_amt").quantiles(
        {"median": 0.5}
    )
    median = col("median").cast("double")
    prior_year_window = (
        Window.partitionBy(ZIP_COLUMN).orderBy("sale_year").rangeBetween(-1, -1)
    )
    return medians.select(
        ZIP_COLUMN,
        "sale_year",
        col("value_count").alias("sale_count"),
        median.alias("median_amt"),
        (median / F.max(median).over(prior_year_window)).alias("growth_ratio"),
    )


def compute_price_per_square_foot(sales: DataFrame) -> DataFrame:
    """Compute the exact median and pooled (total amount / total ``area``) price per square foot by class and year."""
    group_cols = [CLASS_COLUMN, "sale_year"]
    sales_with_rate = sales.withColumn(
        "rate", safe_divide(col("sale_amt"), col("area"))
    )
    rates = Distribution(
        sales_with_rate, group_cols, "rate", summed=["sale_amt", "area"]
    )
    medians = rates.quantiles({"median_rate": 0.5}).withColumnRenamed(
        "value_count", "sale_count"
    )
    pooled = rates.counts.groupBy(*group_cols).agg(
        safe_divide(F.sum("sale_amt"), F.sum("area")).alias("pooled_rate")
    )
    return null_safe_join(medians, pooled, group_cols, "inner")


def aggregate_prices_by_rooms(sales: DataFrame) -> DataFrame:
    """Compute the sale count and min, max and mean amount by year, bedroom count and bathroom count."""
    return sales.groupBy("sale_year", "bedroom_cnt", "bathroom_cnt").agg(
        count("*").alias("sale_count"),
        F.min("sale_amt").alias("min_amt"),
        F.max("sale_amt").alias("max_amt"),
        safe_divide(F.sum("sale_amt"), count("*")).alias("mean_amt"),
    )


def get_top_sales_by_price(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most expensive sales per zip code and year, breaking ties by earliest feed position."""
    ranked = top_per_key(
        sales,
        [ZIP_COLUMN, "sale_year"],
        [desc("sale_amt"), POSITION_COLUMN],
        n,
        "price_rank",
    )
    detail_cols = (
        "sales_history_key",
        "property_key",
        "sale_day",
        "sale_amt",
        "property_street_nbr_name_text",
    )
    return ranked.select(ZIP_COLUMN, "sale_year", "price_rank", *detail_cols)


def compute_yearly_deciles(sales: DataFrame) -> DataFrame:
    """Aggregate each year's sales into price deciles, with each decile's share of the year's total amount."""
    year_total = F.sum("amount_sum").over(Window.partitionBy("sale_year"))
    return (
        Distribution(sales, ["sale_year"], "sale_amt")
        .tiles(10)
        .groupBy("sale_year", col("tile").alias("decile"))
        .agg(
            F.sum("copies").alias("sale_count"),
            F.min("sale_amt").alias("min_amt"),
            F.max("sale_amt").alias("max_amt"),
            total(col("sale_amt") * col("copies")).alias("amount_sum"),
        )
        .withColumn("amount_share", safe_divide(col("amount_sum"), year_total))
    )


def find_price_outliers(sales: DataFrame) -> DataFrame:
    """Return sales more than 1.5 interquartile ranges (IQR) below Q1 or above Q3 for their class and year.

    The bounds are compared as exact decimals, so a sale equal to a bound is never flagged.
    """
    group_cols = ["sale_year", CLASS_COLUMN]
    sales = materialize(sales.select("sales_history_key", *group_cols, "sale_amt"))
    q1 = col("q1").cast("decimal(22,5)")
    q3 = col("q3").cast("decimal(22,5)")
    iqr_margin = (q3 - q1) * expr("1.5")
    quartiles = Distribution(sales, group_cols, "sale_amt").quantiles(
        {"q1": 0.25, "q3": 0.75}
    )
    bounds = quartiles.withColumns(
        {
            "q1": q1.cast("double"),
            "q3": q3.cast("double"),
            "low": q1 - iqr_margin,
            "high": q3 + iqr_margin,
        }
    )
    direction = when(col("sale_amt") < col("low"), "low").when(
        col("sale_amt") > col("high"), "high"
    )
    return (
        lookup_join(
            sales,
            materialize(bounds),
            group_cols,
            "inner",
            spread_by="sales_history_key",
            nulls_match=True,
        )
        .select(*sales.columns, "q1", "q3", direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def with_trailing_market_stats(sales: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Add to each sale the count and mean amount of sales in its zip code over the preceding ``lookback_days``.

    The windows run over one row per zip code and day, and each trailing sum is the difference of two running totals.
    """
    sales = materialize(
        sales.select("sales_history_key", ZIP_COLUMN, "sale_day", "sale_amt")
    )
    daily = sales.groupBy(ZIP_COLUMN, "sale_day").agg(
        count("*").alias("count"), F.sum("sale_amt").alias("amount")
    )
    day_window = Window.partitionBy(ZIP_COLUMN).orderBy(unix_date("sale_day"))

    def trailing_sum(col_name: str) -> Column:
        total_through_prior_day, total_before_start = (
            coalesce(
                F.sum(col_name).over(
                    day_window.rangeBetween(Window.unboundedPreceding, -lag)
                ),
                lit(0),
            )
            for lag in (1, lookback_days + 1)
        )
        return total_through_prior_day - total_before_start

    stats = daily.select(
        ZIP_COLUMN,
        "sale_day",
        trailing_sum("count").alias("market_count"),
        trailing_sum("amount").alias("amount"),
    )
    stats = stats.withColumn(
        "market_mean", safe_divide(col("amount"), col("market_count"))
    ).drop("amount")
    return (
        lookup_join(
            sales, stats, [ZIP_COLUMN, "sale_day"], spread_by="sales_history_key"
        )
        .select(*sales.columns, "market_count", "market_mean")
        .withColumn("price_ratio", safe_divide(col("sale_amt"), col("market_mean")))
    )


def zip_median_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median sale price by zip code and year, with year-over-year growth."""
    market = Market(spark, data_dir)
    return compute_median_growth(market.with_property(market.priced_sales, ZIP_COLUMN))


def price_per_square_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices per finished square foot by property class and year."""
    market = Market(spark, data_dir)
    sales_with_area = market.with_parcel(
        market.priced_sales, sum_finished_areas(market.interiors), "inner"
    )
    return compute_price_per_square_foot(
        market.with_property(sales_with_area, CLASS_COLUMN)
    )


def price_by_bed_bath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices by year and by the number of bedrooms and bathrooms on the sold parcel."""
    market = Market(spark, data_dir)
    return aggregate_prices_by_rooms(
        market.with_parcel(market.priced_sales, room_totals(market.interiors))
    )


def top_sales_by_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most expensive sales of each zip code and year."""
    market = Market(spark, data_dir)
    return get_top_sales_by_price(
        market.with_property(
            market.priced_sales,
            ZIP_COLUMN,
            "property_street_nbr_name_text",
            how="inner",
        )
    )


def price_deciles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's price deciles and each decile's share of the total sale amount."""
    return compute_yearly_deciles(Market(spark, data_dir).priced_sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers within each class and year, such as data entry errors and nominal transfers."""
    market = Market(spark, data_dir)
    return find_price_outliers(market.with_property(market.priced_sales, CLASS_COLUMN))


def trailing_market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the mean price in its zip code over the preceding year."""
    market = Market(spark, data_dir)
    return with_trailing_market_stats(
        market.with_property(market.priced_sales, ZIP_COLUMN, how="inner")
    )
