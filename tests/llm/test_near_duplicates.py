"""Test near-duplicate clustering against brute-force pairwise comparison, and check sketch properties."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from deedmart.llm import near_duplicates
from deedmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from deedmart.llm.set_sketch import log_likelihoods, sketch
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower,
    random_words,
    split_words,
)


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(split_words(lower(text)))
        for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    )


def compute_sketch(elements) -> np.ndarray:
    return sketch(np.array(elements, np.uint64), np.array([len(elements)]), 1024)[0]


def test_sketches_merge_by_elementwise_max_and_are_independent_of_batching():
    a, b = range(3), range(2, 5_000)
    assert (
        np.maximum(compute_sketch(a), compute_sketch(b)) == compute_sketch(range(5_000))
    ).all()
    batched = sketch(np.array([*a, *b], np.uint64), np.array([len(a), 0, len(b)]), 1024)
    assert (batched == [compute_sketch(a), np.zeros(1024), compute_sketch(b)]).all()


@pytest.mark.parametrize(
    "other", [range(900), range(100, 1_000), range(500, 3_000), range(5_000, 5_050)]
)
def test_joint_estimate_approximates_jaccard_similarity(other):
    query, grid = range(900), np.linspace(0, 1, 201)
    scores = log_likelihoods(
        compute_sketch(query),
        len(query),
        compute_sketch(other)[None],
        np.array([len(other)]),
        grid,
    )
    assert grid[scores.argmax()] == pytest.approx(
        len(set(query) & set(other)) / len({*query, *other}), abs=0.04
    )


def test_clusters_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    rng = random.Random(1)
    base_doc = random_words(rng, 60)
    boundary_doc = random_words(rng, 101)
    long_doc = random_words(rng, 150_000)
    chain = [random_words(rng, 50)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base_doc, rng.randint(1, 5)) for _ in range(90)]
    at_threshold = boundary_doc[:81]
    below_threshold = boundary_doc[21:]
    word_lists = [
        *chain,
        *variants,
        *[variants[0]] * 60,
        boundary_doc,
        at_threshold,
        below_threshold,
        long_doc,
        apply_random_edits(rng, long_doc, 9),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(chain[3]).replace("a", "A"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
    ]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus.items()), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(corpus, 2)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "other"),
        (None, "A b c"),
        (None, "alone"),
        (2, None),
        (2**62, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "a b c"),
        (1, "other"),
        (2, None),
        (2**62, "alone"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
