"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020):
every node merges into the member of its closed neighbourhood with the lowest hash. The graph shrinks by a
constant factor per iteration, so even long chains converge in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize, materialize_with_count

# The first passes order by node ID instead of hash, so the common case of a star around its lowest ID takes one pass.
ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for each node with an edge to another node. The component label is the ID
    of one of its own nodes, so it can't collide with the ID of an isolated node.
    """
    edges, num_edges = materialize_with_count(_simplify_edges(edges))
    mappings = []
    while num_edges:
        mapping = materialize(_merge_into_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, num_edges = materialize_with_count(
            _simplify_edges(_contract_edges(edges, mapping))
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        relabelled = lookup_join(
            mapping, labels.toDF("component", "_final"), ["component"], spread_by="node"
        )
        labels = materialize(
            relabelled.select(
                "node", coalesce("_final", "component").alias("component")
            )
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return col(node_col) if seed < ORDERED_PASSES else xxhash64(lit(seed), node_col)

    preferred = when(get_priority("a") <= get_priority("b"), col("a")).otherwise(
        col("b")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), preferred.alias("candidate")
    )
    return endpoints.groupBy("node").agg(
        min_by("candidate", get_priority("candidate")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint_col, other_col in (("a", "b"), ("b", "a")):
        lookup = mapping.select(
            col("node").alias(endpoint_col), col("component").alias(f"_{endpoint_col}")
        )
        contracted = lookup_join(
            contracted,
            lookup,
            [endpoint_col],
            "inner",
            spread_by=other_col,
            key_source=edges,
        )
    return contracted.select(col("_a").alias("a"), col("_b").alias("b"))
