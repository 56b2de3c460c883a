"""Sales volume forecasting."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    lit,
    make_date,
    posexplode,
    when,
)

from deedmart.feeds import SALES_AFTER
from deedmart.sources.extract import PULL_DATE
from deedmart.storage.scratch import materialize
from deedmart.warehouse.market import Market

# Weight of each year in a zip code's market share, relative to the following year.
SHARE_DECAY = 0.75

# Damping exponent and cap applied to last year's growth ratio.
TREND_DAMPING = 0.6
MAX_GROWTH = 1.25

# Pseudocount added to both years' totals, so that noise in a small market is not mistaken for a trend.
TREND_PRIOR = 200


def forecast_monthly_sales(sales: DataFrame, year: int) -> DataFrame:
    """Forecast monthly sale counts per zip code for ``year`` from earlier years, and include the actual counts.

    Monthly counts for a single zip code are mostly noise, so the forecast is top-down: the market total
    under a damped trend, times the month's seasonal share, times the zip code's recent market share.
    """
    counts = materialize(
        sales.filter(col("sale_year") <= year)
        .groupBy("property_zip_code", "sale_year", F.month("sale_day").alias("month"))
        .count()
    )
    is_past = col("sale_year") < year
    history = np.zeros((max(year - SALES_AFTER.year, 2), 12))
    for past_year, month, count in (
        counts.filter(is_past).groupBy("sale_year", "month").sum("count").collect()
    ):
        history[past_year - year, month - 1] = count
    sale_weights, monthly_totals = _forecast_market(history)

    weight = when(
        is_past, element_at(lit(sale_weights.tolist()), col("sale_year") - year)
    )
    actuals = [
        F.sum(when(~is_past & (col("month") == month), col("count")).otherwise(0))
        for month in range(1, 13)
    ]
    return (
        counts.groupBy("property_zip_code")
        .agg(
            F.sum(weight * col("count")).alias("share"),
            array(*actuals).alias("actuals"),
        )
        .filter(col("share").isNotNull())
        .select(
            "property_zip_code",
            "share",
            posexplode("actuals").alias("index", "actual_count"),
        )
        .select(
            "property_zip_code",
            make_date(lit(year), col("index") + 1, lit(1)).alias("sale_month"),
            "actual_count",
            (col("share") * lit(monthly_totals.tolist())[col("index")]).alias(
                "forecast_count"
            ),
        )
    )


def _forecast_market(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each year's market share weight per sale and next year's monthly totals, given year-by-month counts."""
    yearly_totals = history.sum(axis=1)
    has_sales = yearly_totals > 0
    if not has_sales.any():
        return np.zeros(len(yearly_totals)), np.zeros(12)
    recency_weights = has_sales * SHARE_DECAY ** np.arange(len(yearly_totals))[::-1]
    sale_weights = (
        recency_weights / recency_weights.sum() / np.maximum(yearly_totals, 1)
    )

    # Use the median so that an outlier month, such as one with a bulk transfer, does not distort seasonality.
    seasonality = np.median(
        (history[has_sales] + 0.5) / (yearly_totals[has_sales, None] + 6), axis=0
    )
    growth = np.clip(
        (yearly_totals[-1] + TREND_PRIOR) / (yearly_totals[-2] + TREND_PRIOR),
        1 / MAX_GROWTH,
        MAX_GROWTH,
    )
    return (
        sale_weights,
        yearly_totals[-1] * growth**TREND_DAMPING * seasonality / seasonality.sum(),
    )


def sales_volume_forecast(
    spark: SparkSession, data_dir: str, run_date: date = PULL_DATE
) -> DataFrame:
    """Backtest a one-year-ahead forecast of monthly sale counts per zip code on the last full year."""
    market = Market(spark, data_dir)
    sales_with_zip = market.with_property(
        market.sales, "property_zip_code", how="inner"
    )
    return forecast_monthly_sales(sales_with_zip, run_date.year - 1)
