"""Comparable sales: the dwellings nearest in area that sold in the same zip code, class and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    max_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
)

from deedmart.feeds import PARCEL_COLUMN, POSITION_COLUMN
from deedmart.operators.dedupe import top_per_key
from deedmart.operators.sequences import with_lag_lead
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.dimensions import sum_finished_areas
from deedmart.warehouse.market import Market

_MARKET_KEYS = ("sale_year", "property_zip_code", "property_class_type_dsc")
_MARKET_AREA_KEYS = (*_MARKET_KEYS, "area")

# For lag/lead, a market's distinct areas are split into range buckets of at most 2**20 values.
RUN_BITS = 20


def get_sold_dwellings(
    sales: DataFrame, properties: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return one row per sale year and property with a known area, with the year's last sale amount as ``price``."""
    last_price = max_by("sale_amt", struct("sale_day", POSITION_COLUMN))
    yearly_prices = sales.groupBy("property_key", "sale_year").agg(
        last_price.alias("price")
    )
    dwellings = lookup_join(
        properties, areas, [PARCEL_COLUMN], "inner", spread_by="property_key"
    )
    return yearly_prices.join(dwellings, "property_key").select(
        *_MARKET_KEYS, "area", "property_key", "price"
    )


def find_nearest_by_area(subjects: DataFrame, k: int = 3) -> DataFrame:
    """Find each subject's ``k`` nearest neighbours by area within its market, breaking ties by lowest property key.

    The result is exact without a pairwise self-join. Only the ``k + 1`` lowest keys per distinct area
    can qualify, and only within the ``k`` nearest distinct areas on either side. This candidate list
    is built once per distinct area and then joined to all subjects with that area.
    """
    subjects = materialize(subjects)
    # Materialize the candidate lists because Spark can't estimate the size of arrays.
    with_candidates = lookup_join(
        subjects,
        materialize(_build_candidate_lists(subjects, k)),
        _MARKET_AREA_KEYS,
        spread_by="property_key",
    )
    # A subject may appear in its own candidate list; the candidates after it then move up one rank.
    subject_position = array_position(
        "short_list.comp_property_key", col("property_key")
    )
    is_after_subject = col("own_place").between(1, col("index"))
    return (
        with_candidates.withColumn("own_place", subject_position)
        .select(
            "property_key",
            "sale_year",
            "own_place",
            posexplode("short_list").alias("index", "comp"),
        )
        .withColumn("comp_rank", col("index") + 1 - is_after_subject.cast("int"))
        .filter((col("index") + 1 != col("own_place")) & (col("comp_rank") <= k))
        .select(
            "property_key",
            "sale_year",
            "comp_rank",
            "comp.comp_property_key",
            "comp.area_gap",
            "comp.comp_amt",
        )
    )


def _build_candidate_lists(subjects: DataFrame, k: int) -> DataFrame:
    """Return the ``k + 1`` nearest subjects for each market and distinct area, nearest first."""
    subjects_by_area = (
        top_per_key(subjects, _MARKET_AREA_KEYS, ["property_key"], k + 1, "place")
        .groupBy(*_MARKET_AREA_KEYS)
        .agg(collect_list(struct("area", "property_key", "price")).alias("own"))
    )
    max_area = subjects.agg(F.max("area")).first()[0] or 0
    bucket_cols = [shiftright("area", RUN_BITS)] if max_area >= 2 ** RUN_BITS else []
    offsets = {
        f"near_{index}": offset
        for index, offset in enumerate(range(-k, k + 1))
        if offset
    }

    def with_area_gap(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["area"] - col("area")).alias("area_gap"),
            candidate["property_key"].alias("comp_property_key"),
            candidate["price"].alias("comp_amt"),
        )

    candidates = transform(
        concat("own", *[coalesce(name, array()) for name in offsets]), with_area_gap
    )
    return with_lag_lead(
        subjects_by_area, _MARKET_KEYS, ["area"], col("own"), offsets, bucket_cols
    ).select(
        *_MARKET_AREA_KEYS,
        F.slice(sort_array(candidates), 1, k + 1).alias("short_list"),
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sold dwelling, find the three nearest in area that sold in the same zip code, class and year."""
    market = Market(spark, data_dir)
    return find_nearest_by_area(
        get_sold_dwellings(
            market.priced_sales, market.properties, sum_finished_areas(market.interiors)
        )
    )
