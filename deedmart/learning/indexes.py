"""House price indexes that control for changes in the mix of properties sold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, year

from deedmart.analytics.ownership import find_resales
from deedmart.learning.backfit import backfit
from deedmart.operators.frames import union_all
from deedmart.session import create_local_df
from deedmart.storage.scratch import materialize_and_clean_up
from deedmart.warehouse.market import Market

# Price factors and their source columns, in the order each backfitting iteration updates them.
FACTORS = {
    "year": "sale_year",
    "zip": "property_zip_code",
    "class": "property_class_type_dsc",
}
BACKFIT_ITERATIONS = 10

_FACTOR_COLUMNS = ("factor", "factor_value", "sale_count", "multiplier")


def fit_repeat_sales(sale_pairs: DataFrame) -> DataFrame:
    """Fit the Bailey, Muth and Nourse (1963) repeat-sales index by least squares on log price ratios.

    The index is 100 in the earliest year and covers the years connected to it by sale pairs. Spark aggregates the
    sale pairs to a count and a sum per pair of years, which is all the normal equations need, so the collected
    result is bounded by the number of years rather than the data volume.
    """
    year_pair_stats = (
        sale_pairs.select(
            year("previous_day").alias("bought"),
            year("sale_day").alias("sold"),
            "price_ratio",
        )
        .filter(col("bought") != col("sold"))
        .groupBy("bought", "sold")
        .agg(count("*").alias("pairs"), F.sum(log("price_ratio")).alias("growth"))
        .toArrow()
    )
    levels = (
        _solve_index_levels(*(column.to_numpy() for column in year_pair_stats.columns))
        if len(year_pair_stats)
        else []
    )
    return create_local_df(
        sale_pairs.sparkSession,
        levels,
        "sale_year int, price_index double, pair_count bigint",
    )


def _solve_index_levels(
    purchase_years: np.ndarray,
    sale_years: np.ndarray,
    pair_counts: np.ndarray,
    log_growth: np.ndarray,
) -> list[tuple[int, float, int]]:
    years = np.union1d(purchase_years, sale_years)
    purchase_idx = np.searchsorted(years, purchase_years)
    sale_idx = np.searchsorted(years, sale_years)
    adjacency = np.zeros((len(years), len(years)), dtype=np.int64)
    adjacency[purchase_idx, sale_idx] = adjacency[sale_idx, purchase_idx] = pair_counts
    pairs_per_year = adjacency.sum(axis=1)
    net_growth = np.bincount(sale_idx, log_growth, len(years)) - np.bincount(
        purchase_idx, log_growth, len(years)
    )

    visited = frontier = np.arange(len(years)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    free_idx = np.flatnonzero(visited)[1:]
    log_level = np.zeros(len(years))
    log_level[free_idx] = np.linalg.solve(
        (np.diag(pairs_per_year) - adjacency)[np.ix_(free_idx, free_idx)],
        net_growth[free_idx],
    )
    columns = (years, 100 * np.exp(log_level), pairs_per_year)
    return list(zip(*(column[visited].tolist() for column in columns), strict=True))


def fit_price_factors(
    sales: DataFrame, iterations: int = BACKFIT_ITERATIONS
) -> DataFrame:
    """Decompose log prices into additive year, zip code and class effects by backfitting.

    Returns one row per ``factor`` and ``factor_value`` with its ``sale_count`` and price ``multiplier``.
    """
    features = sales.withColumns(
        {factor: col(column).cast("string") for factor, column in FACTORS.items()}
    )

    def compute_multipliers() -> DataFrame:
        effects = backfit(
            features, list(FACTORS), {"effect": log("sale_amt")}, lit(1), iterations
        )
        return union_all(
            effect_df.select(lit(factor), factor, "weight", exp("effect")).toDF(
                *_FACTOR_COLUMNS
            )
            for factor, effect_df in effects.items()
        )

    return materialize_and_clean_up(sales.sparkSession, compute_multipliers)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly house price index from properties sold more than once."""
    market = Market(spark, data_dir)
    return fit_repeat_sales(find_resales(market.priced_sales, market.sale_keys))


def mix_adjusted_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate yearly price levels from zip code and property class premiums."""
    market = Market(spark, data_dir)
    return fit_price_factors(
        market.with_property(
            market.priced_sales,
            "property_zip_code",
            "property_class_type_dsc",
            how="inner",
        )
    )
