"""Sale type prediction for unlabelled sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from deedmart.feeds import SALES
from deedmart.functions.amounts import positive
from deedmart.learning.features import build_sale_features, is_held_out
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.market import Market

INPUT_COLUMNS = ("sale_year", "sale_amt", "property_class_type_dsc", "finished_area")

# Grouping keys in lookup order, from the most specific to the global fallback.
BACKOFF_GROUPINGS = (("property_class_type_dsc", "price_band"), ("price_band",), ())

# Minimum number of training sales for a group to take precedence over a coarser one.
MIN_SUPPORT = 8

# Number of price bands per unit of natural log price.
BAND_RESOLUTION = 2


@dataclass(frozen=True)
class SaleTypeModel:
    """A decision table that predicts the most frequent sale type for each property class and relative price band.

    Prices are per square foot where the area is known, and are normalised by the median for the year.
    Unpriced sales get separate bands. The model is fitted from counts, so it supports any number of types.
    """

    levels: DataFrame
    answers: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame, label_col: str) -> SaleTypeModel:
        """Fit the model to predict ``label_col`` from :data:`INPUT_COLUMNS`."""
        median_log_price = percentile_approx(_log_unit_price(), 0.5, 100)
        price_levels = materialize(
            sales.groupBy("sale_year", _has_area().alias("has_area")).agg(
                median_log_price.alias("level")
            )
        )
        type_counts = (
            _with_price_band(sales, price_levels)
            .groupBy(*BACKOFF_GROUPINGS[0], col(label_col).alias("code"))
            .count()
        )
        return cls(price_levels, materialize(_get_majority_types(type_counts)))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_code``; null only if there were no training sales."""
        scored = _with_price_band(sales, self.levels).withColumn(
            "predicted_code", lit(None).cast("string")
        )
        for grouping in BACKOFF_GROUPINGS:
            keyed = scored.withColumn("cell", _cell_key(grouping))
            joined = lookup_join(keyed, self.answers, ["cell"], spread_by=SALES.key)
            scored = joined.withColumn(
                "predicted_code", coalesce("predicted_code", "code")
            ).drop("cell", "code")
        return scored.select(*sales.columns, "predicted_code")


def _has_area() -> Column:
    return positive("finished_area").isNotNull()


def _log_unit_price() -> Column:
    return log(positive("sale_amt")) - log(greatest("finished_area", lit(1)))


def _with_price_band(sales: DataFrame, price_levels: DataFrame) -> DataFrame:
    """Add ``price_band``. ``price_levels`` has at most two rows per year, so it is broadcast."""
    relative_band = floor((_log_unit_price() - col("level")) * BAND_RESOLUTION).cast(
        "string"
    )
    band = (
        when(col("sale_amt").isNull(), "unpriced")
        .when(col("sale_amt") <= 0, "free")
        .otherwise(relative_band)
    )
    joined = sales.withColumn("has_area", _has_area()).join(
        broadcast(price_levels), ["sale_year", "has_area"], "left"
    )
    return joined.withColumn("price_band", band)


def _cell_key(columns: tuple[str, ...]) -> Column:
    return concat_ws(
        "|", lit(str(len(columns))), *[coalesce(name, lit("?")) for name in columns]
    )


def _get_majority_types(counts: DataFrame) -> DataFrame:
    """Roll up the finest-grained counts and return the most frequent ``code`` per ``cell`` with enough support."""
    return (
        counts.select(
            explode(array(*map(_cell_key, BACKOFF_GROUPINGS))).alias("cell"),
            "code",
            "count",
        )
        .groupBy("cell", "code")
        .agg(F.sum("count").alias("votes"))
        .groupBy("cell")
        .agg(
            F.max(struct("votes", "code"))["code"].alias("code"),
            F.sum("votes").alias("support"),
        )
        .filter((col("support") >= MIN_SUPPORT) | (col("cell") == _cell_key(())))
        .drop("support")
    )


def sales_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sale type model on price, date and property features, and score the unlabelled and held-out sales."""
    market = Market(spark, data_dir)
    sales = materialize(
        build_sale_features(market, market.sales).select(
            SALES.key, "given_type_code", *INPUT_COLUMNS
        )
    )
    needs_prediction = col("given_type_code").isNull() | is_held_out()
    scored = SaleTypeModel.fit(
        sales.filter(~needs_prediction), "given_type_code"
    ).predict(sales.filter(needs_prediction))
    return scored.select(
        SALES.key, col("given_type_code").alias("sales_type_code"), "predicted_code"
    )
