"""Test quality metrics against a pure-Python reference, and each rule on synthetic text that violates it."""

from __future__ import annotations

import random
from collections import Counter

from deedmart.llm.quality_rules import Rule, apply_quality_rules
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    uses_python_workers,
    split_words,
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark, capsys):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b\n", "\n", "\r\n", " \n", "#\N{HOUSE BUILDING}\t"]
    long_doc = random_words(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(parts, k=n)) for n in range(90)),
    ]
    rows = [
        *enumerate(texts),
        (None, " ".join(long_doc + long_doc[:10])),
        (7, texts[7]),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, *row.measures[:5]) for row in result_df.collect()], expected
    )
    assert not uses_python_workers(result_df, capsys)


def test_each_rule_flags_only_the_text_that_violates_it(spark):
    words = random_words(random.Random(2), 60)
    lines = [
        f"the {first} of {second}"
        for first, second in zip(words[::2], words[1::2], strict=True)
    ]
    cases = {
        "\n".join(lines[:5]): [],
        "\n".join(lines[:5])[4:]: ["too_short"],
        " ".join(lines[:3] * 2 + ["x", *lines[3:17]]): [],
        " ".join(lines[:3] * 2 + lines[3:16]): ["repeated_phrases"],
        " ".join(line + "x" * 40 for line in lines): ["word_length"],
        " | ".join(lines): ["symbols"],
        " ".join(words): ["few_stop_words"],
        "\nmenu\nmenu\n".join(lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["cut_off_lines"],
        "\n".join(lines[:9] + [line.upper() for line in lines[9:]]): [
            "upper_case_lines"
        ],
    }
    result_df = apply_quality_rules(documents(spark, enumerate(cases))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_same_rows(
        result_df.collect(),
        [(n, failed, not failed) for n, failed in enumerate(cases.values())],
    )


def test_custom_rules_replace_defaults_and_use_inclusive_bounds(spark):
    docs_df = documents(spark, enumerate(["# a", "# #", None]))
    result_df = apply_quality_rules(
        docs_df, [Rule("hashes", "n_symbols", per="n_words", at_most=0.5)]
    )
    assert_same_rows(
        result_df.select("doc_id", "kept").collect(), [(0, True), (1, False), (2, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
