"""Per-property sales history: resales, latest sales and holding periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lead,
    lit,
    product,
    shiftright,
    struct,
    year,
)

from deedmart.feeds import POSITION_COLUMN
from deedmart.functions.amounts import safe_divide
from deedmart.functions.dates import decade, date_literal
from deedmart.operators.sequences import with_lag_lead
from deedmart.operators.skew import build_hot_key_predicate
from deedmart.sources.extract import PULL_DATE
from deedmart.warehouse.market import Market

QUICK_RESALE_DAYS = 365

# For hot property keys, each day's sales are split into range buckets of at most 2**16 feed positions.
RUN_BITS = 16


def find_resales(sales: DataFrame, key_source: DataFrame | None = None) -> DataFrame:
    """Pair each resale with the previous sale of the same property, ordered by day and then feed position.

    Most properties use a single window partition. Hot keys, such as a time-share resort, are split into buckets.
    ``key_source`` is a cheaper DataFrame than ``sales`` to scan for hot keys.
    """
    key_cols = ["property_key"]
    order_cols = ["sale_day", POSITION_COLUMN]
    sale_cols = ("sales_history_key", "property_key", "sale_day", "sale_amt")
    sales = sales.filter(col("property_key").isNotNull()).select(
        POSITION_COLUMN, *sale_cols
    )
    sale = struct("sales_history_key", "sale_day", "sale_amt")

    is_hot_key = build_hot_key_predicate(
        (sales if key_source is None else key_source).dropna(subset=key_cols), key_cols
    )
    if is_hot_key is None:
        paired = with_lag_lead(sales, key_cols, order_cols, sale, {"previous": -1})
    else:
        bucket_cols = [col("sale_day"), shiftright(POSITION_COLUMN, RUN_BITS)]
        paired = with_lag_lead(
            sales.filter(~is_hot_key), key_cols, order_cols, sale, {"previous": -1}
        ).unionByName(
            with_lag_lead(
                sales.filter(is_hot_key),
                key_cols,
                order_cols,
                sale,
                {"previous": -1},
                bucket_cols,
            )
        )
    holding_days = datediff("sale_day", "previous.sale_day")
    return paired.filter(col("previous").isNotNull()).select(
        *sale_cols,
        col("previous.sales_history_key").alias("previous_key"),
        col("previous.sale_day").alias("previous_day"),
        col("previous.sale_amt").alias("previous_amt"),
        holding_days.alias("holding_days"),
        safe_divide(col("sale_amt"), col("previous.sale_amt")).alias("price_ratio"),
        (holding_days <= QUICK_RESALE_DAYS).alias("quick_resale"),
    )


def get_latest_sales(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Return every property with its sale count, first sale date and latest sale, if any."""
    sale = struct(
        "sale_day", POSITION_COLUMN, "sales_history_key", "sale_amt", "sales_type_dsc"
    )
    sale_summaries = sales.groupBy("property_key").agg(
        count("*").alias("sales"),
        F.min("sale_day").alias("first_sale_day"),
        F.max(sale).alias("latest"),
    )
    return properties.join(sale_summaries, "property_key", "left").select(
        "property_key",
        "property_zip_code",
        coalesce("sales", lit(0)).alias("sale_count"),
        "first_sale_day",
        col("latest.sales_history_key").alias("last_sale_key"),
        col("latest.sale_day").alias("last_sale_day"),
        col("latest.sale_amt").alias("last_sale_amt"),
        col("latest.sales_type_dsc").alias("last_sales_type_dsc"),
    )


def estimate_holding_survival(sales: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of holding periods, in years, for each purchase decade.

    Each distinct sale date of a property starts a holding period. Periods still open at ``as_of`` are right-censored.
    At most one period starts per property and day, so the number of days bounds each window partition's size.
    """
    censor_date = date_literal(as_of)
    next_sale_day = lead("sale_day").over(
        Window.partitionBy("property_key").orderBy("sale_day")
    )
    held_years = floor(
        datediff(coalesce("resold_on", censor_date), "sale_day") / 365
    ).cast("int")
    duration_asc_window = Window.partitionBy("purchase_decade").orderBy("held_years")
    duration_desc_window = Window.partitionBy("purchase_decade").orderBy(
        desc("held_years")
    )
    return (
        sales.filter(col("property_key").isNotNull() & (col("sale_day") < censor_date))
        .select("property_key", "sale_day")
        .distinct()
        .withColumn("resold_on", next_sale_day)
        .groupBy(
            decade(year("sale_day")).alias("purchase_decade"),
            held_years.alias("held_years"),
        )
        .agg(
            count("resold_on").alias("resold"),
            count_if(col("resold_on").isNull()).alias("still_held"),
        )
        .withColumn(
            "at_risk",
            F.sum(col("resold") + col("still_held")).over(duration_desc_window),
        )
        .withColumn(
            "survival",
            product(1 - col("resold") / col("at_risk")).over(duration_asc_window),
        )
        .select(
            "purchase_decade",
            "held_years",
            "at_risk",
            "resold",
            "still_held",
            "survival",
        )
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each priced sale with its property's previous one to show holding time, gain and quick resales."""
    market = Market(spark, data_dir)
    return find_resales(market.priced_sales, market.sale_keys)


def latest_sale_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest sale and a sales history summary for every property, including those never sold."""
    market = Market(spark, data_dir)
    return get_latest_sales(market.sales, market.properties)


def holding_period_survival(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Estimate how long buyers hold a property, treating those who still own it on the run date as censored."""
    return estimate_holding_survival(Market(spark, data_dir).sales, run_date)
