"""Test sequence packing against exhaustive search, per-item best fit and direct tokenizer output."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedmart.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from deedmart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    get_default_tokenizer_path,
    pack_chunks,
)
from deedmart.llm.queries import sequence_packing
from deedmart.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)


def optimal_bin_count(items: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimising (bin count, last bin's load) for every subset of items."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(items)):
        options = (
            (best[subset ^ 1 << n], item)
            for n, item in enumerate(items)
            if subset >> n & 1
        )
        best.append(
            min(
                (bins, load + w) if load + w <= capacity else (bins + 1, w)
                for (bins, load), w in options
            )
        )
    return best[-1][0]


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        spans = pairwise(sorted({0, *range(len(token_ids), 0, -capacity)}))
        chunks += [
            (doc_id, n, a, b - a, np.array(token_ids[a:b], "<u4").tobytes())
            for n, (a, b) in enumerate(spans)
        ]
    return chunks


def test_dominance_reduction_preserves_optimum_and_fixes_bins_of_one_to_three_items():
    rng, pattern_sizes = random.Random(1), set()
    for _ in range(300):
        items = [
            rng.randint(rng.choice([2, 5]), rng.choice([10, 20])) for _ in range(8)
        ]
        fixed, remaining = reduce_by_dominance(Counter(items), 20)
        assert Counter(
            item for pattern in fixed.elements() for item in pattern
        ) + remaining == Counter(items)
        assert all(sum(pattern) <= 20 for pattern in fixed)
        assert fixed.total() + optimal_bin_count(
            list(remaining.elements()), 20
        ) == optimal_bin_count(items, 20)
        pattern_sizes.update(map(len, fixed))
    assert pattern_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(50):
        items, loads = rng.choices(rng.sample(range(1, 51), 6), k=200), []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        assert sorted(
            map(sum, best_fit_decreasing(Counter(items), 50).elements())
        ) == sorted(loads)


def test_plan_for_a_trillion_chunks_has_few_patterns_and_little_padding():
    rng = random.Random(3)
    histogram = {
        length: rng.randrange(10**9, 2 * 10**9) * (1_300 - length) // 1_000
        for length in range(1, 1_025)
    }
    plan = plan_bins(histogram, 1_024)
    assert len(plan) < 5_000
    assert plan.total() * 1_024 <= 1.001 * sum(
        length * count for length, count in histogram.items()
    )


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng = random.Random(4)
    parts = [
        *"  \n\t'sa1.é\x1c\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{HOUSE BUILDING}",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(random_words(rng, 20_000)),
        " " * 5_000,
    ]
    texts += ["".join(rng.choices(parts, k=n)) for n in range(150)]
    rows = [*enumerate(texts), (None, "x"), *[(3, "one")] * 99]
    expected = reference_chunks(rows, 64)
    packed_df = pack_chunks(tokenize_and_chunk(documents(spark, rows), capacity=64), 64)
    assert_same_rows(packed_df.drop("sequence_id", "offset").collect(), expected)

    sequences = assemble_sequences(packed_df).collect()
    unpacked = []
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    for _, token_bytes, doc_ids, offsets in sequences:
        assert len(token_bytes) <= 4 * 64
        unpacked += zip(
            doc_ids,
            (token_bytes[4 * a : 4 * b] for a, b in pairwise([*offsets, 64])),
            strict=True,
        )
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


def test_job_packs_sequences_without_gaps(spark, small_dir):
    chunks = reference_chunks(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_dir, "documents")
        ],
        1_024,
    )
    result = sequence_packing(spark, small_dir).collect()
    sequences = defaultdict(list)
    assert_same_rows(
        [row[:5] for row in result], [(*chunk[:4], crc32(chunk[4])) for chunk in chunks]
    )
    for row in result:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 1_024
        )
    assert (
        len(sequences)
        <= best_fit_decreasing(Counter(chunk[3] for chunk in chunks), 1_024).total()
    )


def test_rejects_chunk_exceeding_capacity(spark):
    chunks_df = with_conflicting_columns(
        create_local_df(spark, [(1, 0, 0)], "doc_id bigint, piece int, first bigint")
    )
    with pytest.raises(ValueError, match="1 to 8"):
        pack_chunks(chunks_df.withColumn("length", chunks_df.doc_id + 8), 8)


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(tokenize_and_chunk(documents(spark, []))).collect() == []
