"""Test substring deduplication against brute-force window counts, and suffix sorting against Python's sort."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from deedmart.llm import repeated_bytes, suffix_sort
from deedmart.llm.queries import repeated_bytes_dedup
from deedmart.llm.repeated_bytes import remove_repeated_bytes
from deedmart.llm.suffix_sort import Suffixes
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    read_table_rows,
)


def brute_force_repeated_bytes(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[n : n + window] for _, text in texts for n in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for n in range(len(text) - window + 1):
            if counts[text[n : n + window]] > 1:
                repeat_mask[n : n + window] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeated
        ]
        deduplicated = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return results


@pytest.mark.parametrize("base", [suffix_sort.BASE, 1])
def test_suffix_sort_handles_hash_collisions(monkeypatch, base):
    monkeypatch.setattr(suffix_sort, "BASE", base)
    rng = random.Random(1)
    group_sizes = [1, 2, 7, 64, 126]
    data = bytes(rng.choices(b"\0ab", k=300))
    starts = np.array(rng.choices(range(260), k=200))
    lengths = np.array(rng.choices(range(40), k=200))
    order, lcp_lengths = Suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, np.array(group_sizes)
    ).sort()
    strings = [
        data[start : start + length]
        for start, length in zip(starts, lengths, strict=True)
    ]
    for begin, end in pairwise(np.cumsum([0, *group_sizes])):
        expected = sorted(strings[begin:end])
        assert [strings[n] for n in order[begin:end]] == expected
        assert lcp_lengths[begin:end].tolist() == [
            -1,
            *(len(commonprefix(pair)) for pair in pairwise(expected)),
        ]


def test_deduplication_matches_brute_force_with_small_slices(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SLICE_SEGMENTS", 16)
    monkeypatch.setattr(repeated_bytes, "SCAN_BYTES", 2_000)
    rng = random.Random(2)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("abcdefghij", k=length))

    passage = generate_text(260)
    fragment = generate_text(150)
    long_doc = random_words(rng, 4_000)
    prefixes = [generate_text(70) for _ in range(30)]
    suffixes = [generate_text(70) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{n}{passage[:200]}{n}" for n in "12"],
        *[f"{n}{letter * 199}{n}" for n in "34" for letter in "yz"],
        *(
            passage[:130],
            passage[130:],
            "w" * 200,
            "v" * 201,
            "the cat " * 900 + generate_text(300) + "the cat " * 30,
        ),
        *[
            generate_text(rng.randrange(50)) + passage + generate_text(9)
            for _ in range(70)
        ],
        *[
            rng.choice(prefixes)[rng.randrange(60) :] + fragment + rng.choice(suffixes)
            for _ in range(70)
        ],
        *(
            " ".join(long_doc),
            " ".join(apply_random_edits(rng, long_doc, 150)),
            " ".join(random_words(rng, 60) * 2),
        ),
    ]
    duplicate = generate_text(250)
    rows = [
        *enumerate(texts),
        (-1, duplicate),
        (-1, duplicate),
        (-1, generate_text(250)),
        (None, passage),
        (None, None),
    ]
    assert_same_rows(
        remove_repeated_bytes(documents(spark, rows)).collect(),
        brute_force_repeated_bytes(rows, 200),
    )


@pytest.mark.parametrize("window", [5, 40])
def test_short_windows_match_brute_force_on_small_alphabet(spark, window):
    rng = random.Random(window)
    parts = ["a", "b", "ab", "é", "aaaaaaaaab" * (window // 10)]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(2 * window))))
        for n in range(window)
    ]
    assert_same_rows(
        remove_repeated_bytes(documents(spark, rows), window).collect(),
        brute_force_repeated_bytes(rows, window),
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_bytes(rows, 200)
    ]
    assert_same_rows(
        collect_sorted_rows(repeated_bytes_dedup(spark, small_dir)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
