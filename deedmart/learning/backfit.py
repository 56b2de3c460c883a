"""Backfitting for additive categorical effects. Effects stay in DataFrames to support high-cardinality factors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedmart.operators.frames import union_all
from deedmart.operators.skew import lookup_join
from deedmart.session import run_concurrently
from deedmart.storage.scratch import materialize


def backfit(
    df: DataFrame,
    factors: Sequence[str],
    targets: Mapping[str, Column],
    weight: Column,
    iterations: int,
    prior_weight: float = 0.0,
) -> dict[str, DataFrame]:
    """Return one DataFrame per factor with each level's total ``weight`` and its effect on each of the ``targets``.

    Effects start at 0. Each iteration updates the factors in order, setting a level's effect to the weighted mean
    of its partial residuals, shrunk towards 0 by an additional ``prior_weight``. Factors must not be null.

    The input is scanned once, since an update needs only the sums per level and the weight of each pair of levels.
    """
    additive_columns = ["weight", *targets]
    weighted_sums = [
        F.sum(weight * target).alias(name) for name, target in targets.items()
    ]
    aggregated = materialize(
        df.groupBy(*factors).agg(F.sum(weight).alias("weight"), *weighted_sums)
    )

    def sum_by(input_df: DataFrame, *group_columns: str) -> DataFrame:
        return input_df.groupBy(*group_columns).agg(
            *[F.sum(name).alias(name) for name in additive_columns]
        )

    grouping_sets = [*combinations(factors, 1), *combinations(factors, 2)]
    marginal_dfs = run_concurrently(
        df.sparkSession,
        [partial(materialize, sum_by(aggregated, *group)) for group in grouping_sets],
    )
    marginals = dict(zip(map(frozenset, grouping_sets), marginal_dfs, strict=True))
    effects: dict[str, DataFrame] = {}

    def compute_residual_adjustment(factor: str, other: str) -> DataFrame:
        pair_weights = marginals[frozenset((factor, other))].drop(*targets)
        joined = lookup_join(
            pair_weights,
            effects[other].drop("weight"),
            [other],
            "inner",
            spread_by=factor,
        )
        return joined.selectExpr(
            factor, "0 as weight", *[f"-weight * {name} as {name}" for name in targets]
        )

    for factor in list(factors) * iterations:
        residual_terms = [
            marginals[frozenset([factor])],
            *(
                compute_residual_adjustment(factor, other)
                for other in effects
                if other != factor
            ),
        ]
        means = {name: col(name) / (col("weight") + prior_weight) for name in targets}
        effects[factor] = materialize(
            sum_by(union_all(residual_terms), factor).withColumns(means)
        )
    return effects
