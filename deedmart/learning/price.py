"""A hedonic regression model of sale prices."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
)

from deedmart.learning.backfit import backfit
from deedmart.learning.features import SIZE_COLUMNS, build_sale_features, is_held_out
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.market import Market

CATEGORICAL_FEATURES = (
    "sale_year",
    "sales_type_code",
    "property_zip_code",
    "property_class_type_dsc",
)
NUMERIC_FEATURES = ("lot_size_qty", *SIZE_COLUMNS)

# The categorical features are nearly independent, so backfitting converges quickly. The initial fit can be approximate.
FIRST_SWEEPS, FINAL_SWEEPS = 1, 3

# Ridge penalty: each effect is shrunk towards zero as if by this many pseudo-observations.
PRIOR_SALES = 0.3

# A sale with a log-price residual of this size in the initial fit gets half weight in the final fit.
OUTLIER_SCALE = 0.3

# Predictions are clamped to the range of amounts that the warehouse can store.
_LOG_RANGE = (math.log(0.01), math.log(1e16))

_CATEGORY_COLUMNS = [f"trait_{name}" for name in CATEGORICAL_FEATURES]
_INDICATOR_COLUMNS = [f"has_{name}" for name in NUMERIC_FEATURES]
_LOG_COLUMNS = [f"log_{name}" for name in NUMERIC_FEATURES]


@dataclass(frozen=True)
class PriceModel:
    """A ridge regression of log price on year, sale type, zip code, class and log sizes.

    Attributes:
        effects: One DataFrame per categorical feature, with each value's additive ``effect`` on the log price.
        slopes: Coefficients for the presence indicator and the log of each numeric feature.
    """

    intercept: float
    effects: Mapping[str, DataFrame]
    slopes: Mapping[str, float]

    @classmethod
    def fit(cls, sales: DataFrame) -> PriceModel:
        """Fit the model on priced sales in two passes. All coefficients are zero if the input is empty.

        The second pass downweights outliers found by the first, such as nominal and mistyped prices.
        """
        inputs = _build_model_inputs(sales).withColumn("label", log("sale_amt"))
        residual = (col("label") - col("estimate")) / OUTLIER_SCALE
        initial_model = _fit_weighted_regression(inputs, lit(1.0), FIRST_SWEEPS)
        return _fit_weighted_regression(
            materialize(_with_estimate(inputs, initial_model)),
            1 / (1 + residual * residual),
            FINAL_SWEEPS,
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a finite, positive ``predicted_amt``, even for missing or unseen feature values."""
        low, high = map(lit, _LOG_RANGE)
        amount = exp(least(greatest("estimate", low), high))
        return _with_estimate(_build_model_inputs(sales), self).select(
            *sales.columns, amount.alias("predicted_amt")
        )


def _build_model_inputs(sales: DataFrame) -> DataFrame:
    """Add a string key per categorical feature, and a presence indicator and log per numeric feature."""
    category_keys = [
        concat_ws("=", lit(name), col(name).cast("string"))
        for name in CATEGORICAL_FEATURES
    ]
    indicators = [(coalesce(name, lit(0)) > 0).cast("int") for name in NUMERIC_FEATURES]
    logs = [log(greatest(name, lit(1))) for name in NUMERIC_FEATURES]
    return sales.withColumns(
        dict(
            zip(
                _CATEGORY_COLUMNS + _INDICATOR_COLUMNS + _LOG_COLUMNS,
                category_keys + indicators + logs,
                strict=True,
            )
        )
    )


def _fit_weighted_regression(
    inputs: DataFrame, weight: Column, sweeps: int
) -> PriceModel:
    """Fit a weighted ridge regression using every sale and every category value.

    Categorical effects are first partialled out of the label and each numeric feature. The slopes are then solved
    from the exact normal equations of the residuals (Frisch and Waugh, 1933).
    """
    feature_cols = [*_INDICATOR_COLUMNS, *_LOG_COLUMNS]
    value_cols, weighted, weight = (
        [*feature_cols, "label"],
        inputs.withColumn("weight", weight),
        col("weight"),
    )
    means = weighted.agg(
        *[
            (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
            for name in value_cols
        ]
    ).first()
    if means.label is None:
        return PriceModel(0.0, {}, {})

    centred = weighted.withColumns(
        {name: col(name) - means[name] for name in value_cols}
    )
    effects = backfit(
        centred,
        _CATEGORY_COLUMNS,
        {name: col(name) for name in value_cols},
        weight,
        sweeps,
        PRIOR_SALES,
    )
    residuals = _add_effects(
        centred, effects, {name: -col(name) for name in value_cols}
    )
    cross_products = residuals.agg(
        *[
            F.sum(weight * col(row) * col(column))
            for row in feature_cols
            for column in value_cols
        ]
    ).first()
    normal_equations = np.reshape(cross_products, (len(feature_cols), len(value_cols)))
    solution = np.linalg.solve(
        normal_equations[:, :-1] + PRIOR_SALES * np.eye(len(feature_cols)),
        normal_equations[:, -1],
    )
    slopes = dict(zip(feature_cols, solution.tolist(), strict=True))

    effect = (col("label") - _linear_term(slopes)).alias("effect")
    intercept = means.label - sum(slope * means[name] for name, slope in slopes.items())
    return PriceModel(
        intercept,
        {
            category_col: effect_df.select(category_col, effect)
            for category_col, effect_df in effects.items()
        },
        slopes,
    )


def _linear_term(slopes: Mapping[str, float]) -> Column:
    return sum((slope * col(name) for name, slope in slopes.items()), lit(0.0))


def _add_effects(
    inputs: DataFrame, effects: Mapping[str, DataFrame], terms: Mapping[str, Column]
) -> DataFrame:
    """Join each effect table and add its ``terms`` to the corresponding columns. Unseen categories contribute zero."""
    result = inputs
    for category_col, effect_df in effects.items():
        lookup_df = effect_df.select(
            category_col,
            struct(*[term.alias(name) for name, term in terms.items()]).alias("added"),
        )
        result = lookup_join(
            result,
            lookup_df,
            [category_col],
            spread_by="sales_history_key",
            key_source=inputs,
        )
        result = result.withColumns(
            {name: expr(f"{name} + coalesce(added.{name}, 0)") for name in terms}
        ).drop("added")
    return result


def _with_estimate(inputs: DataFrame, model: PriceModel) -> DataFrame:
    """Add the estimated log price."""
    base_estimates = inputs.withColumn(
        "estimate", model.intercept + _linear_term(model.slopes)
    )
    return _add_effects(base_estimates, model.effects, {"estimate": col("effect")})


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on date, type, location, class and interior features, and score the held-out sales."""
    market = Market(spark, data_dir)
    features = build_sale_features(market, market.priced_sales)
    sales = materialize(
        features.select(
            "sales_history_key", "sale_amt", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
        )
    )
    model = PriceModel.fit(sales.filter(~is_held_out()))
    return model.predict(sales.filter(is_held_out())).select(
        "sales_history_key", "sale_amt", "predicted_amt"
    )
