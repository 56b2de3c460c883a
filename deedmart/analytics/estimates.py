"""Approximate quantiles and distinct counts from mergeable yearly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    struct,
)

from deedmart.functions.dates import decade
from deedmart.storage.lake import Lake
from deedmart.warehouse.market import Market

PERCENT_POINTS = (5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a normalized rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2_500

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the :data:`PERCENT_POINTS` percentiles of sale amounts per year and overall (null ``sale_year``).

    The sketches store integer cents, so every estimate is an amount present in the data.
    """
    cents = (col("sale_amt") * 100).cast("bigint")
    sketch_size = lit(QUANTILE_SKETCH_SIZE)
    yearly_sketches = sales.groupBy("sale_year").agg(
        count("*").alias("sales"),
        call_function("kll_sketch_agg_bigint", cents, sketch_size).alias("sketch"),
    )
    merged = yearly_sketches.rollup("sale_year").agg(
        F.sum("sales").alias("sale_count"),
        call_function("kll_merge_agg_bigint", "sketch", sketch_size).alias("sketch"),
    )
    ranks = lit([percentile / 100 for percentile in PERCENT_POINTS])
    estimates = call_function("kll_sketch_get_quantile_bigint", "sketch", ranks)
    return merged.select(
        "sale_year", "sale_count", posexplode(estimates).alias("index", "cents")
    ).select(
        "sale_year",
        lit(list(PERCENT_POINTS))[col("index")].alias("percent_point"),
        "sale_count",
        (col("cents").cast("decimal(18,0)") / 100)
        .cast("decimal(18,2)")
        .alias("approx_amt"),
    )


def build_yearly_property_sketches(sales: DataFrame) -> DataFrame:
    """For each year, count the sales with a non-null property key and build a HyperLogLog sketch of those keys."""
    return (
        sales.filter(col("property_key").isNotNull())
        .groupBy("sale_year")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("property_key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def combine_property_sketches(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches into sale counts and approximate distinct property counts per year, decade and overall."""
    start_years = {
        "year": col("sale_year"),
        "decade": decade(col("sale_year")),
        "all": lit(0),
    }
    periods = [
        struct(lit(grain).alias("period_kind"), year.alias("period_start"))
        for grain, year in start_years.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "sales", "sketch")
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("sales").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_properties"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per year and overall, for fast profiling of very large loads."""
    return estimate_quantiles(Market(spark, data_dir).priced_sales)


def approx_properties_sold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store one sketch per year and use the sketches to estimate the number of distinct properties sold."""
    sketches = build_yearly_property_sketches(Market(spark, data_dir).sales)
    return combine_property_sketches(
        Lake(spark, root).store("summaries/properties_sold", sketches)
    )
