"""Tests comparing the generic operators with plain Python, on both small-data and large-data code paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id

from deedmart.operators.components import connected_components
from deedmart.operators.dedupe import first_per_key
from deedmart.operators.frames import conform_to_schema
from deedmart.operators.numbering import BlockOffsets, number_rows
from deedmart.operators.quantiles import Distribution
from deedmart.operators.sequences import join_as_of_day, with_lag_lead
from deedmart.operators.skew import HotKeys, build_hot_key_predicate, lookup_join
from deedmart.session import create_local_df
from deedmart.storage.scratch import materialize, releasing_scratch
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.scaling import with_settings


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("large")


def test_first_per_key_keeps_entire_first_row_and_groups_null_keys(spark):
    df = create_local_df(
        spark,
        [(3, 1, "late"), (1, 1, None), (5, None, "a"), (4, None, "b")],
        "at int, k int, v string",
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["at"])) == [
        (1, 1, None),
        (4, None, "b"),
    ]


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        create_local_df(spark, [("x", 1)], "extra string, a int"),
        {"b": "date", "a": "bigint"},
    )
    assert conformed_df.dtypes == [("b", "date"), ("a", "bigint")]
    assert collect_sorted_rows(conformed_df) == [(None, 1)]


def test_numbering_is_gapless_for_dense_sparse_and_extreme_positions(
    spark, either_size
):
    rng = random.Random(1)
    positions = sorted(
        {
            *range(16_000, 17_000),
            -(2**63),
            2**63 - 1,
            *(rng.getrandbits(62) for _ in range(300)),
        }
    )
    df = create_local_df(
        spark, zip(rng.sample(positions, len(positions))), "at bigint"
    ).repartition(5)
    expected = [(position, row_number) for row_number, position in enumerate(positions)]

    block_offsets = BlockOffsets(df, "at")
    assert block_offsets.count == len(positions)
    assert collect_sorted_rows(block_offsets.number(df, "n")) == expected
    assert (
        collect_sorted_rows(block_offsets.slice(df, "n", skip=380, top=630))
        == expected[380:1010]
    )
    assert (
        collect_sorted_rows(block_offsets.slice(df, "n", skip=len(positions), top=5))
        == []
    )


def test_number_rows_supports_tiebreakers_and_custom_start(spark):
    df = create_local_df(spark, [(9, 1), (2, 8), (2, 3)], "at bigint, tie int")
    assert collect_sorted_rows(number_rows(df, "at", "n", start=10, ties=["tie"])) == [
        (2, 3, 10),
        (2, 8, 11),
        (9, 1, 12),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_standard_join(spark, either_size, how, nulls_match):
    left = [(row_id, [7, None, row_id][row_id % 3]) for row_id in range(300)]
    right = [(7, "a"), (7, "b"), (None, "n"), (2, "c"), (1000, "unused")]
    expected = []
    for row_id, key in left:
        matches = [
            value
            for right_key, value in right
            if right_key == key and (nulls_match or key is not None)
        ]
        expected += [
            (row_id, key, value) for value in matches or [None] * (how == "left")
        ]

    df = create_local_df(spark, left, "id int, k int")
    lookup_df = create_local_df(spark, right, "k int, v string")
    joined_df = lookup_join(
        df, lookup_df, ["k"], how, spread_by="id", nulls_match=nulls_match
    )
    assert_same_rows(collect_sorted_rows(joined_df.select("id", "k", "v")), expected)


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(240_000).selectExpr("id", "if(id % 3 = 0, 7, id) as k")
    lookup_df = spark.range(240_000).selectExpr("id as k", "-id as v")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with with_settings(spark, shuffle_join_conf):
        counts_df = (
            lookup_join(df, lookup_df, ["k"], spread_by="id")
            .groupBy(spark_partition_id())
            .agg(F.count("v"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 240_000
    assert max(partition_sizes) < 1.5 * 240_000 / len(partition_sizes)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(3),
            spark.range(3).selectExpr("int(id) as id"),
            ["id"],
            spread_by="id",
        )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert build_hot_key_predicate(spark.range(200_000), ["id"]) is None


def test_hot_keys_are_detected_for_multiple_columns_in_one_pass(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 7, -id) as a", "if(id % 2 = 0, null, id) as b"
    )
    with releasing_scratch():
        hot_keys = HotKeys(materialize(df), ["id"], ["a"], ["b"])
        assert hot_keys.test(["id"]) is None
    # The materialized data has been deleted, so a second pass would fail.
    assert collect_sorted_rows(
        df.filter(hot_keys.test(["a"])).groupBy("a").count()
    ) == [(7, 100_000)]
    assert collect_sorted_rows(
        df.filter(hot_keys.test(["b"])).groupBy("b").count()
    ) == [(None, 150_000)]


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_lag_and_lead_cross_bucket_boundaries(spark, levels):
    rng = random.Random(2)
    sequences = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in enumerate([1, 2, 9, 150])
    }
    offsets = {"back_two": -2, "back": -1, "ahead": 1, "ahead_three": 3}
    expected = [
        (
            key,
            position,
            *[
                (
                    positions[index + offset]
                    if 0 <= index + offset < len(positions)
                    else None
                )
                for offset in offsets.values()
            ],
        )
        for key, positions in sequences.items()
        for index, position in enumerate(positions)
    ]
    df = create_local_df(spark, [row[:2] for row in expected], "k int, at int")
    bucket_cols = [shiftright("at", 6), shiftright("at", 4)][:levels]
    assert_same_rows(
        collect_sorted_rows(
            with_lag_lead(df, ["k"], ["at"], col("at"), offsets, bucket_cols)
        ),
        expected,
    )


def test_as_of_join_selects_latest_version_on_or_before_date(spark, either_size):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(8)]
    versions = [
        (1, days[2], "a"),
        (1, days[5], None),
        (2, days[0], "b"),
        (None, days[0], "never"),
    ]
    lookups = [(key, day) for key in (1, 1, 2, 3, None) for day in days]
    df = create_local_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(lookups)],
        "id int, k int, day date",
    )
    joined_df = join_as_of_day(
        df,
        create_local_df(spark, versions, "k int, day date, v string"),
        "k",
        "day",
        spread_by="id",
    )

    results = joined_df.collect()
    assert len(results) == len(lookups)
    for row in results:
        candidates = [
            (value,)
            for key, day, value in versions
            if key is not None and key == row.k and day <= row.day
        ]
        assert row.version == (candidates[-1] if candidates else None)


def test_exact_quantiles_match_numpy(spark, either_size):
    rng = random.Random(3)
    groups = {
        "one": [5.0],
        "two": [-1.0, 1e15],
        "tied": [3.0] * 200 + [1.0, 9.0],
        "narrow": [1e9 + rng.random() for _ in range(101)],
        None: [rng.choice([-1, 0, 1]) * rng.lognormvariate(3, 4) for _ in range(500)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    ]
    quantiles_df = Distribution(
        create_local_df(spark, rows, "g string, v double"), ["g"], "v"
    ).quantiles(probabilities)
    assert_same_rows(collect_sorted_rows(quantiles_df), expected)


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [Decimal("9999999999999999.98"), Decimal("9999999999999999.99")]
    df = create_local_df(
        spark, [(1, amount) for amount in amounts], "g int, v decimal(18,2)"
    )
    assert Distribution(df, ["g"], "v").quantiles({"q": 0.25}).first().q == Decimal(
        "9999999999999999.9825"
    )


def test_tiles_split_tied_values_at_boundaries(spark, either_size):
    groups = {1: [4, 4, 9], 2: [1] * 7 + [2] * 50 + list(range(3, 40))}
    expected = Counter(
        (name, value, 10 * rank // len(values) + 1)
        for name, values in groups.items()
        for rank, value in enumerate(values)
    )
    df = create_local_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "g int, v int",
    )
    tiles_df = Distribution(df, ["g"], "v").tiles(10)
    assert_same_rows(
        collect_sorted_rows(tiles_df),
        [(*key, count) for key, count in expected.items()],
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, either_size):
    nodes = random.Random(4).sample(range(-(10**6), 10**6), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:397]
    pair = [-(2**63), 2**63 - 1]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *pairwise(cycle * 2),
        pair,
        (nodes[-1], nodes[-1]),
    ]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
