"""Nearest neighbour search by inner product, with one vantage-point tree per vector shard.

Each vector shard is paired with each query block to form tiles of bounded size. Each tile computes a local top-k per
query, and Spark merges the results across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from deedmart.llm.blocks import enumerate_counts
from deedmart.storage.scratch import materialize_with_count

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8_192
LEAF_VECTORS = 256

# Tolerances for rounding errors in cosines and in the distances derived from them.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, relaxation: float = 1.0
) -> DataFrame:
    """Return each query's top ``count`` vectors by inner product, excluding the vector with the query's own id.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the double-precision inner product as ``score``. Ties are broken by the smaller id.

    A subtree is pruned if its triangle inequality bound, multiplied by ``relaxation``, exceeds the distance to the
    worst neighbour so far. The default of 1 gives an exact search. Larger factors trade recall for speed and only
    suit vectors of similar norm: a single large-norm outlier can cause most true neighbours to be pruned.

    Rows are dropped if their id is null or their vector is null, zero, or has a null or non-finite component. Rows
    are deduplicated by id, keeping the lexicographically greatest vector. Vectors of different dimensions are never
    compared.
    """
    if relaxation < 1 or count < 1:
        raise ValueError("the relaxation and the count must be at least 1")
    vectors, vector_count = materialize_with_count(_clean_vectors(vectors))
    queries, query_count = materialize_with_count(_clean_vectors(queries))
    partition_counts = {
        "shard": vector_count // SHARD_VECTORS + 1,
        "block": query_count // BLOCK_QUERIES + 1,
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        replica_ids = explode(sequence(lit(0), lit(partition_counts[replica_col] - 1)))
        tile_keys = {
            "dimension": size("embedding"),
            hash_col: pmod(F.hash("vec_id"), partition_counts[hash_col]),
            replica_col: replica_ids,
        }
        return df.withColumns(tile_keys).groupBy("dimension", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                {
                    "query_id": np.empty(0, np.int64),
                    "vec_id": np.empty(0, np.int64),
                    "score": np.empty(0),
                }
            )
        return BatchSearch(
            VantagePointTree(*_to_sorted_arrays(shard), count + 1),
            *_to_sorted_arrays(block),
            count,
            relaxation,
        ).run()

    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and their vectors as NumPy arrays, sorted by id."""
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


@dataclass(frozen=True)
class _SplitNode:
    """An internal node that splits points at ``radius`` from a vantage point. Leaves are arrays of point indices."""

    vantage: np.ndarray
    radius: float
    inside: _SplitNode | np.ndarray
    outside: _SplitNode | np.ndarray


class VantagePointTree:
    """An index of one shard. Keeps only the first ``max_copies`` of identical vectors, as the rest can't reach the top-k.

    An extra dimension maps all vectors onto the unit sphere, where a larger inner product means a smaller distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, max_copies: int) -> None:
        _, inverse, counts = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), False, True, True
        )
        kept_indices = np.argsort(inverse, kind="stable")[
            enumerate_counts(counts)[1] < max_copies
        ]
        self.ids = ids[kept_indices]
        self.vectors = vectors[kept_indices]
        norms = np.linalg.norm(self.vectors, axis=1)
        self.scale = norms.max()
        self.points = np.column_stack(
            [self.vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.root = self._grow(np.arange(len(kept_indices)))

    def _grow(self, indices: np.ndarray) -> _SplitNode | np.ndarray:
        """Build a subtree, splitting at the median distance from the point farthest from the parent's vantage point."""
        if len(indices) <= LEAF_VECTORS:
            return indices
        vantage = self.points[indices[-1]]
        distances = _cosines_to_distances(self.points[indices] @ vantage)
        inside, outside = np.array_split(np.argsort(distances), 2)
        return _SplitNode(
            vantage,
            distances[outside[0]],
            self._grow(indices[inside]),
            self._grow(indices[outside]),
        )


class BatchSearch:
    """A vectorized tree search for a block of queries. ``compared`` counts the query-vector pairs checked at leaves."""

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._relaxation = relaxation
        norms = np.linalg.norm(queries, axis=1)
        self._points = np.column_stack([queries / norms[:, None], np.zeros(len(ids))])
        self._scales = norms * tree.scale
        self._scores = np.full((len(ids), count), -np.inf)
        self._found = np.zeros((len(ids), count), np.int64)
        self.compared = 0

    def run(self) -> pa.Table:
        """Return each query's top-k vectors in the tree."""
        self._visit(self._tree.root, np.arange(len(self._ids)))
        query_indices, ranks = np.nonzero(self._scores > -np.inf)
        neighbours = {
            "vec_id": self._found[query_indices, ranks],
            "score": self._scores[query_indices, ranks],
        }
        return pa.table({"query_id": self._ids[query_indices], **neighbours})

    def _visit(self, node: _SplitNode | np.ndarray, query_indices: np.ndarray) -> None:
        """Search each query's nearer subtree first, and the other only if it may still contain a neighbour."""
        if not len(query_indices):
            return
        if not isinstance(node, _SplitNode):
            self._compare(node, query_indices)
            return
        signed_distances = (
            _cosines_to_distances(self._points[query_indices] @ node.vantage)
            - node.radius
        )

        def should_visit(lower_bounds: np.ndarray) -> np.ndarray:
            worst_cosines = self._worst_cosines(query_indices)
            return (
                lower_bounds - _DISTANCE_TOLERANCE
            ) * self._relaxation <= _cosines_to_distances(worst_cosines)

        self._visit(node.inside, query_indices[signed_distances < 0])
        self._visit(node.outside, query_indices[should_visit(-signed_distances)])
        self._visit(
            node.inside,
            query_indices[(signed_distances >= 0) & should_visit(signed_distances)],
        )

    def _compare(self, leaf_indices: np.ndarray, query_indices: np.ndarray) -> None:
        """Prefilter a leaf with a matrix product, then rescore each candidate pair so that identical vectors tie exactly."""
        self.compared += len(leaf_indices) * len(query_indices)
        cosines = self._points[query_indices] @ self._tree.points[leaf_indices].T
        thresholds = self._worst_cosines(query_indices)
        count = self._scores.shape[1]
        if len(leaf_indices) > count and (is_unfilled := np.isinf(thresholds)).any():
            thresholds[is_unfilled] = np.partition(cosines[is_unfilled], -count - 1)[
                :, -count - 1
            ]
        rows, columns = np.nonzero(cosines >= thresholds[:, None] - _COSINE_TOLERANCE)
        is_not_self = (
            self._ids[query_indices[rows]] != self._tree.ids[leaf_indices[columns]]
        )
        pair_queries = query_indices[rows[is_not_self]]
        pair_vectors = leaf_indices[columns[is_not_self]]
        for start in range(0, len(pair_queries), SHARD_VECTORS):
            self._admit(
                pair_queries[start : start + SHARD_VECTORS],
                pair_vectors[start : start + SHARD_VECTORS],
            )

    def _admit(self, query: np.ndarray, vector_indices: np.ndarray) -> None:
        """Score query-vector index pairs and merge them into each query's top-k. Pairs must be sorted by query."""
        unique_queries, pair_counts = np.unique(query, return_counts=True)
        count = self._scores.shape[1]
        padding = ((0, 0), (0, pair_counts.max()))
        scores = np.pad(self._scores[unique_queries], padding, constant_values=-np.inf)
        neighbour_ids = np.pad(self._found[unique_queries], padding)
        rows, offsets = enumerate_counts(pair_counts)
        scores[rows, count + offsets] = (
            self._queries[query] * self._tree.vectors[vector_indices]
        ).sum(axis=1)
        neighbour_ids[rows, count + offsets] = self._tree.ids[vector_indices]
        top_k = np.lexsort((neighbour_ids, -scores))[:, :count]
        self._scores[unique_queries] = np.take_along_axis(scores, top_k, axis=1)
        self._found[unique_queries] = np.take_along_axis(neighbour_ids, top_k, axis=1)

    def _worst_cosines(self, query_indices: np.ndarray) -> np.ndarray:
        return self._scores[query_indices, -1] / self._scales[query_indices]


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
