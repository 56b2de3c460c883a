"""Test nearest-neighbour search against brute-force pairwise scoring."""

from __future__ import annotations

import numpy as np
import pytest

from deedmart.llm import neighbours
from deedmart.llm.neighbours import (
    BatchSearch,
    VantagePointTree,
    find_nearest_neighbours,
)
from deedmart.llm.queries import embedding_neighbours
from deedmart.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        scored = sorted(
            (-float(np.dot(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_unrelaxed_search_is_exact_across_shards_with_ties_and_invalid_rows(
    spark, monkeypatch
):
    for name, size in (
        ("SHARD_VECTORS", 150),
        ("BLOCK_QUERIES", 40),
        ("LEAF_VECTORS", 8),
    ):
        monkeypatch.setattr(neighbours, name, size)
    points = np.random.default_rng(1).integers(1, 40, (400, 3)) - 20.5
    points[::3] = [15, -15, 15]
    vectors = {**dict(enumerate(points.tolist(), -50)), 500: [1.0], 501: [-2.0]}
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [float("nan"), 1.0, 1.0],
        [float("inf"), 1.0, 1.0],
    ]
    df = embeddings(
        spark,
        [
            *vectors.items(),
            (5, vectors[5]),
            (None, [99.0] * 3),
            *zip(range(600, 630, 5), invalid),
        ],
    )
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), count=6, relaxation=1
    )
    assert_same_rows(
        neighbours_df.collect(),
        brute_force_neighbours(vectors, [n for n in vectors if n % 5 == 0], 6),
    )


def test_relaxed_search_reduces_comparisons_and_keeps_high_recall(monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 32)
    points = np.random.default_rng(2).normal(size=(4_000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = VantagePointTree(np.arange(4_000), points, 11)
    exact, relaxed = (
        BatchSearch(tree, np.arange(100), points[:100], 10, relaxation)
        for relaxation in (1, 1.5)
    )
    expected, actual = (
        {(row["query_id"], row["vec_id"]) for row in s.run().to_pylist()}
        for s in (exact, relaxed)
    )
    assert relaxed.compared < exact.compared < 100 * 4_000 / 2
    assert len(expected & actual) >= 0.95 * len(expected)


def test_default_search_has_full_recall_with_large_norm_outlier(spark):
    points = np.random.default_rng(3).normal(size=(2_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= 3
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = embeddings(spark, vectors.items())
    actual = {
        row[:3]
        for row in find_nearest_neighbours(df, df.filter("vec_id % 100 = 0")).collect()
    }
    expected = {
        row[:3]
        for row in brute_force_neighbours(vectors, list(range(0, 2_000, 100)), 20)
    }
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall == 1
    assert actual == expected


def test_job_has_high_recall(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_dir, "embeddings")
    }
    query_ids = [n for n in vectors if n % 20 == 0]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(vectors, query_ids, 20)
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in embedding_neighbours(
            spark, medium_dir
        ).collect()
    }
    matched = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(matched) >= 0.95 * len(expected)
    assert [actual[pair] for pair in matched] == pytest.approx(
        [expected[pair] for pair in matched], rel=1e-12
    )


def test_returns_no_neighbours_without_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, single_row_df).collect()
        == []
    )
