"""Build the date dimension from the calendar file, or generate it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofmonth,
    explode,
    greatest,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from deedmart.feeds import SALES, SALES_AFTER
from deedmart.functions.dates import date_key, exact_day
from deedmart.functions.text import grouped_integer
from deedmart.sources.extract import Extract
from deedmart.warehouse.cleaning import filter_in_period


def is_valid_calendar_row() -> Column:
    """Check whether a calendar row has a key of 1-9 digits (ignoring commas) and a valid date."""
    return (
        grouped_integer(col("sale_date_key")).isNotNull()
        & exact_day(col("sale_date")).isNotNull()
    )


def build_date_dimension(calendar_df: DataFrame) -> DataFrame:
    """Return valid calendar rows with the key and date parsed. Does not fill gaps or deduplicate dates."""
    parsed_columns = {
        "sale_date_key": grouped_integer(col("sale_date_key")),
        "sale_date": exact_day(col("sale_date")),
    }
    return calendar_df.filter(is_valid_calendar_row()).withColumns(parsed_columns)


def with_date_key(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the lowest ``sale_date_key`` in the date dimension for each ``sale_day``, or null if there is no match.

    The broadcast side has one row per date with a four-digit year, so its size is bounded regardless of data volume.
    """
    date_keys = dim_date.groupBy(col("sale_date").alias("sale_day")).agg(
        F.min("sale_date_key").alias("sale_date_key")
    )
    return sales.join(broadcast(date_keys), "sale_day", "left")


def generate_date_dimension(sales: DataFrame) -> DataFrame:
    """Generate a contiguous date dimension from 1980 through the end of the year of the latest ``sale_day``."""
    first_year = lit(SALES_AFTER.year)
    years = sequence(first_year, greatest(year(F.max("sale_day")), first_year))
    dates = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    sale_date = col("sale_date")
    return (
        sales.agg(years.alias("years"))
        .select(explode("years").alias("year"))
        .select(explode(dates).alias("sale_date"))
        .select(
            date_key(sale_date).alias("sale_date_key"),
            sale_date,
            year(sale_date).alias("cal_year"),
            month(sale_date).alias("cal_month"),
            dayofmonth(sale_date).alias("cal_day"),
            weekday(sale_date).alias("cal_weekday"),
            quarter(sale_date).alias("cal_quarter"),
        )
    )


def calendar_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a date dimension that covers all valid sale dates, to use in place of the calendar file."""
    return generate_date_dimension(
        filter_in_period(Extract(spark, data_dir).feed(SALES), SALES)
    )
