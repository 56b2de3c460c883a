"""Near-duplicate clustering: LSH banding of SetSketch registers, likelihood filtering and exact Jaccard verification.

Documents that share an LSH bucket are candidates, but candidate pairs are never materialized. The first pass compares
each bucket member only with the bucket's pivot (its smallest key), which connects most of each cluster in linear time.
The second pass exactly resolves buckets that still span several components: documents outside the largest component
are compared with all other members, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from deedmart.llm.blocks import (
    TextBuffer,
    hash_ngrams,
    run_start_mask,
    iter_text_blocks,
)
from deedmart.llm.set_sketch import log_likelihoods, sketch
from deedmart.llm.steps import run_with_shuffle_cleanup, assign_unique_keys
from deedmart.operators.components import connected_components
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize

# Approximate limits on the shingles and documents on each side (probe or target) of a tile.
TILE_SHINGLES = 2**19
TILE_DOCUMENTS = 256

# Skip verifying a candidate estimated below the threshold if the threshold is this many nats less likely than the estimate.
LIKELIHOOD_MARGIN = 14.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the default bands, the false negative rate is three in a million at exactly 80 percent similarity, and lower
    for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_registers: int = 6


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is represented by its set of word shingles, with A to Z lower-cased; a text shorter than the shingle
    size forms a single shingle. Documents match if their Jaccard similarity is at least ``percent``, and clusters are
    the connected components of those matches. A cluster's id is its smallest ``doc_id``, and that document is kept.

    A null or wordless text has an empty set and forms a singleton cluster. Rows that share an id are separate
    documents, and only one of them is kept if they match. A row with a null id is kept only if its cluster has no
    non-null id. Other columns are ignored.
    """
    return _compute_clusters(assign_unique_keys(docs), similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept, with all their columns."""
    rows = assign_unique_keys(docs)
    return rows.join(
        _compute_clusters(rows, similarity).filter("not kept"), "key", "left_anti"
    ).select("row.*")


def _compute_clusters(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute() -> DataFrame:
        schema = "key bigint, doc_id bigint, n_shingles bigint, digest binary, registers binary"
        sketches = materialize(
            rows.drop("row").mapInArrow(partial(_sketch_texts, similarity), schema)
        )
        # Deduplicate identical shingle sets so that only one representative of each is compared.
        sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "registers")]
        unique_sets = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("key"), *sketch_aggs)
        )
        labelled = reduce(
            _relabel,
            _find_components(unique_sets, rows, similarity),
            unique_sets.withColumn("component", col("key")),
        )
        labelled = materialize(labelled.select("digest", "component"))
        members = lookup_join(
            sketches.drop("registers"), labelled, ["digest"], spread_by="key"
        )
        members = materialize(
            members.withColumn("component", coalesce("component", "key"))
        )

        first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest", "key")).alias(
            "first"
        )
        canonical_docs = materialize(
            members.groupBy("component")
            .agg(first_doc)
            .select("component", "first.doc_id", "first.key")
        )
        clustered = lookup_join(
            members,
            canonical_docs.toDF("component", "component_id", "kept_key"),
            ["component"],
            spread_by="key",
        )
        return clustered.selectExpr(
            "key", "doc_id", "n_shingles", "component_id", "key = kept_key as kept"
        )

    return run_with_shuffle_cleanup(rows.sparkSession, compute)


def _find_components(
    unique_sets: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return two ``node`` to ``component`` mappings: the first labels the sets, the second merges its components."""
    band_bytes = 2 * similarity.band_registers
    band_hashes = [
        xxhash64(lit(i), substring("registers", i * band_bytes + 1, band_bytes))
        for i in range(similarity.bands)
    ]
    banded = unique_sets.select(
        "key", "n_shingles", explode(array(*band_hashes)).alias("bucket")
    )
    pivots = (
        banded.groupBy("bucket")
        .agg(F.min("key").alias("group"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        lookup_join(
            banded,
            materialize(pivots.drop("size")),
            ["bucket"],
            "inner",
            spread_by="key",
        )
    )
    members = members.withColumn("component", col("key"))
    candidate_sketches = unique_sets.select("key", "registers").join(
        members.select("key").distinct(), "key"
    )
    candidates = materialize(candidate_sketches.join(rows.select("key", "text"), "key"))

    labels = connected_components(
        _find_similarity_edges(_build_star_groups(members), candidates, similarity)
    )
    unresolved = _build_unresolved_groups(_relabel(members.drop("group"), labels))
    return [
        labels,
        connected_components(
            _find_similarity_edges(unresolved, candidates, similarity)
        ),
    ]


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each ``component`` through ``labels``, leaving unmatched values unchanged."""
    joined = lookup_join(
        rows, labels.toDF("component", "label"), ["component"], spread_by="key"
    )
    return joined.withColumn("component", coalesce("label", "component")).drop("label")


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, with the pivot as probe and the other members of its buckets as targets."""
    group_members = materialize(members.drop("bucket").distinct())
    slice_counts = group_members.groupBy("group").agg(
        lit(1).alias("probe_slices"), ceil(_load()).alias("target_slices")
    )
    group_members = lookup_join(
        group_members, materialize(slice_counts), ["group"], spread_by="key"
    )
    return group_members.selectExpr(
        "*", "key = group as probe", "key != group as target"
    )


def _build_unresolved_groups(members: DataFrame) -> DataFrame:
    """Build comparison groups for buckets that span several components, keyed by the component of each bucket's pivot.

    All members are targets, and those outside the group's largest component are also probes.
    """
    is_unresolved = (F.min("component") != F.max("component")).alias("open")
    buckets = members.groupBy("bucket").agg(
        min_by("component", "key").alias("group"), is_unresolved
    )
    group_members = lookup_join(
        members,
        materialize(buckets.filter("open")),
        ["bucket"],
        "inner",
        spread_by="key",
    )
    group_members = materialize(group_members.drop("bucket", "open").distinct())
    slice_counts = (
        group_members.groupBy("group", "component")
        .agg(_load().alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "component"))["component"].alias("core"),
            ceil(F.sum("load") - F.max("load")).alias("probe_slices"),
            ceil(F.sum("load")).alias("target_slices"),
        )
    )
    group_members = lookup_join(
        group_members, materialize(slice_counts), ["group"], spread_by="key"
    )
    return group_members.selectExpr("*", "component != core as probe", "true as target")


def _load() -> Column:
    """Return an aggregate for a group's size as a multiple of the capacity of one tile side."""
    return F.sum(
        greatest(
            least(col("n_shingles") / TILE_SHINGLES, lit(1.0)), lit(1 / TILE_DOCUMENTS)
        )
    )


def _find_similarity_edges(
    group_members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with its targets and return edges between the components of matching documents."""

    def assign_tiles(side: str, other_side: str) -> Column:
        own_slice = pmod(xxhash64("key"), col(f"{side}_slices"))

        def build_assignment(other_slice: Column) -> Column:
            slices = {side: own_slice, other_side: other_slice}
            tile_id = slices["probe"] * col("target_slices") + slices["target"]
            return struct(tile_id.alias("tile"), lit(side == "probe").alias("is_probe"))

        return when(
            col(side),
            transform(
                sequence(lit(0), col(f"{other_side}_slices") - 1), build_assignment
            ),
        )

    assignments = flatten(
        array_compact(
            array(assign_tiles("probe", "target"), assign_tiles("target", "probe"))
        )
    )
    # Sort in a total order so that a task retried after an executor loss emits the same edges.
    tiled = (
        group_members.join(candidates, "key")
        .select("group", inline(assignments), "key", "component", "registers", "text")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "is_probe", "key")
    )
    return tiled.mapInArrow(partial(_link_tiles, similarity), "a bigint, b bigint")


def build_shingle_sets(texts: TextBuffer, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    word_hashes, offsets = texts.word_hashes()
    shingles = hash_ngrams(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            doc_shingles = hash_ngrams(word_hashes[start:end], end - start)
        else:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
        shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
    return shingle_sets


def _sketch_texts(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_blocks(batches):
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = sketch(
            np.concatenate(shingle_sets),
            sizes,
            similarity.bands * similarity.band_registers,
        )
        digests = [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ]
        columns = {
            "n_shingles": sizes,
            "digest": digests,
            "registers": [row.tobytes() for row in registers],
        }
        yield pa.record_batch({"key": rows["key"], "doc_id": rows["doc_id"], **columns})


class _TileMember(NamedTuple):
    group: int
    tile: int
    is_probe: bool
    component: int
    registers: bytes
    shingles: np.ndarray


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[_TileMember]:
        for rows, texts in iter_text_blocks(batches):
            fields = [rows[name].to_pylist() for name in _TileMember._fields[:-1]]
            yield from map(
                _TileMember,
                *fields,
                build_shingle_sets(texts, similarity.shingle_words),
            )

    tiles = groupby(iter_members(), lambda member: (member.group, member.tile))
    edges = [edge for _, tile in tiles for edge in _link_tile(list(tile), similarity)]
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )


def _link_tile(
    members: list[_TileMember], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a tile's similarity graph, skipping pairs that are already connected."""
    registers = np.frombuffer(
        b"".join(member.registers for member in members), "<u2"
    ).reshape(len(members), -1)
    bands = registers.view(f"V{2 * similarity.band_registers}")
    sizes = np.array([len(member.shingles) for member in members])
    labels = np.array([member.component for member in members])
    is_probe = np.array([member.is_probe for member in members])
    jaccard_grid = np.append(np.linspace(0, 1, 41), similarity.percent / 100)
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (labels != labels[probe]))
        targets = targets[(bands[targets] == bands[probe]).any(axis=1)]
        log_liks = log_likelihoods(
            registers[probe],
            sizes[probe],
            registers[targets],
            sizes[targets],
            jaccard_grid,
        )
        estimates = jaccard_grid[log_liks.argmax(axis=1)]
        is_plausible = (estimates >= jaccard_grid[-1]) | (
            log_liks[:, -1] >= log_liks.max(axis=1) - LIKELIHOOD_MARGIN
        )
        for target in targets[is_plausible][np.argsort(-estimates[is_plausible])]:
            if labels[target] != labels[probe] and _is_similar(
                members[probe].shingles, members[target].shingles, similarity
            ):
                yield labels[probe], labels[target]
                labels[labels == labels[target]] = labels[probe]


def _is_similar(
    one: np.ndarray, other: np.ndarray, similarity: SimilarityConfig
) -> bool:
    intersection_size = np.count_nonzero(
        other.take(np.searchsorted(other, one), mode="clip") == one
    )
    return 100 * intersection_size >= similarity.percent * (
        len(one) + len(other) - intersection_size
    )
