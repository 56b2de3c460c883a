"""Mix sources to target weights by upsampling or downsampling their documents, using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from deedmart.llm.expressions import WORD_PATTERN, text_or_empty
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize, materialize_and_clean_up

# Number of sampling seeds to try per source. The one whose sample is closest to the target size is used.
SAMPLING_TRIALS = 32

# A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default_weight``."""
    weight_map = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    source_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(source_weight, lit(float(default_weight)))
    )


def round_robin_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by name, nulls last.

    There may be one source per website, so each range partition is numbered in a separate task.
    """
    weights = lit([float(weight) for weight in cycle])

    def assign_weights(sources: DataFrame) -> DataFrame:
        by_name = asc_nulls_last("source")
        # Range partition boundaries depend on sampling, so materialize the partition IDs before reusing them.
        partitioned = materialize(
            sources.orderBy(by_name).withColumn("range", spark_partition_id())
        )
        preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
        partition_offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", preceding_count.alias("start"))
        )
        global_index = (
            col("start")
            + row_number().over(Window.partitionBy("range").orderBy(by_name))
            - 1
        )
        weight = get(weights, (global_index % len(cycle)).cast("int"))
        return partitioned.join(partition_offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. The texts are scanned once.

    Returns each row's ``doc_id``, ``source`` and ``size`` in words, its source's ``source_size``, ``target`` and
    ``rate``, and its ``copies``: the integer part of the rate, plus one with probability equal to the fractional part.
    Sampling uses a hash of a seed, ``doc_id`` and ``text``, so it is deterministic and duplicate rows get the same
    result. Each source uses the best of several seeds, since a few long documents could push a small source far from
    its target.

    A null text has size 0, null sources form their own group, and null IDs are allowed. A source without
    words has target 0 and is excluded from the mix. Other columns are ignored.
    """
    sizes = materialize(_compute_document_sizes(docs, seed))
    rates = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _compute_rates_with_best_trial(sizes, weights, fraction, max_rate),
    )
    copies = _copies(col("trial")).alias("copies")
    return _join_sources(sizes, rates).select(
        "doc_id", "source", "size", "source_size", "target", "rate", copies
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, with the number of copies given by :func:`plan_mix`."""

    def compute_rates() -> DataFrame:
        return _compute_rates_with_best_trial(
            materialize(_compute_document_sizes(docs, seed)),
            weights,
            fraction,
            max_rate,
        )

    rows = docs.select(struct("*").alias("row"), "source", _sampling_hash(seed))
    rows_with_rates = _join_sources(
        rows, materialize_and_clean_up(docs.sparkSession, compute_rates)
    )
    return rows_with_rates.select(
        "row", explode(array_repeat(lit(0), _copies(col("trial"))))
    ).select("row.*")


def compute_sampling_rates(
    sizes: DataFrame, weights: Weights, fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Allocate ``fraction`` of the total ``size`` across sources in proportion to their weights.

    Returns ``source``, ``source_size``, ``target`` and ``rate``. Each target is capped at ``max_rate`` times its
    source's size; the excess is redistributed to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(weights(totals))
    max_target = col("source_size") * float(max_rate)
    target = least(
        max_target,
        col("weight") * _solve_words_per_weight(sources, max_target, fraction),
    )
    rate = when(
        target > 0, least(target / col("source_size"), lit(float(max_rate)))
    ).otherwise(0.0)
    return materialize(
        sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
    )


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return docs.select(
        "doc_id", "source", word_count.alias("size"), _sampling_hash(seed)
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("lot")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(
        df, sources, ["source"], "inner", spread_by="lot", nulls_match=True
    )


def _compute_rates_with_best_trial(
    sizes: DataFrame, weights: Weights, fraction: float, max_rate: float
) -> DataFrame:
    """Extend :func:`compute_sampling_rates` with the ``trial`` whose sample size is closest to each source's target."""
    rates = compute_sampling_rates(sizes, weights, fraction, max_rate)
    trial_errors = array(
        *[
            F.abs(F.sum(col("size") * _copies(lit(n))) - col("target"))
            for n in range(SAMPLING_TRIALS)
        ]
    )
    errors_by_source = (
        _join_sources(sizes, rates)
        .groupBy(*rates.columns)
        .agg(trial_errors.alias("misses"))
    )
    best_trial = array_position("misses", array_min("misses")) - 1
    return errors_by_source.select(
        *rates.columns, best_trial.cast("int").alias("trial")
    )


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, fraction: float
) -> float:
    """Find the words per unit of weight by water-filling, until the uncapped sources absorb the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_target
        remaining_budget = F.sum("source_size") * float(fraction) - F.sum(
            when(is_capped, max_target).otherwise(0.0)
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _copies(trial: Column) -> Column:
    """Stochastically round ``rate`` to a copy count, using the upper 53 bits of a hash as the uniform draw."""
    uniform_draw = shiftrightunsigned(xxhash64("lot", trial), 11) / float(2**53)
    base_copies = floor("rate")
    return (base_copies + (uniform_draw < col("rate") - base_copies).cast("int")).cast(
        "int"
    )
