"""Test source mixing against worked examples."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from deedmart.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from deedmart.llm.queries import source_mix
from deedmart.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    uses_python_workers,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.scaling import with_settings


def make_corpus(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, source string, text string")
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # The weights are 1, 2, 3, 1, 2. Source "a" only hits its cap once the other sources' excess is redistributed.
    sizes = {"Z": 700, "a": 90, "b": 10, "é": 0, None: 200}
    rows = [(None, source, "word " * size or None) for source, size in sizes.items()]
    targets = {"Z": 700 / 3, "a": 270.0, "b": 30.0, "é": 0.0, None: 1_400 / 3}
    rates_df = plan_mix(make_corpus(spark, rows), round_robin_weights()).select(
        "source", "source_size", "target", "rate"
    )
    assert_same_rows(
        rates_df.collect(),
        [(s, size, targets[s], targets[s] / (size or 1)) for s, size in sizes.items()],
    )


def test_assigns_round_robin_weights_across_range_partitions(spark):
    names = [
        *sorted(["", "é", "\uffff", "\U0001f600", *(f"site {n}" for n in range(500))]),
        None,
    ]
    sources_df = create_local_df(
        spark, [(name,) for name in reversed(names)], "source string"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, shuffle_conf):
        weighted_df = round_robin_weights()(sources_df)
        assert len(weighted_df.inputFiles()) == 7
        assert dict(weighted_df.collect()) == {
            name: n % 3 + 1 for n, name in enumerate(names)
        }


def test_resamples_documents_deterministically_at_source_rate(spark, large, capsys):
    rows = [(n, "rare" if n % 5 == 0 else "hot", "two words") for n in range(5_000)]
    docs_df = make_corpus(spark, [*rows, (None, None, ""), (1, "unwanted", None)])
    weights = weights_by_name({"hot": 1, "rare": 1})
    plan = plan_mix(docs_df, weights).select("doc_id", "source", "copies").collect()
    copies = defaultdict(list)
    for _, source, count in plan:
        copies[source].append(count)
    assert [set(copies[name]) for name in ("hot", "rare", None, "unwanted")] == [
        {0, 1},
        {2, 3},
        {0},
        {0},
    ]
    assert [sum(copies["hot"]), sum(copies["rare"])] == pytest.approx(
        [2_500, 2_500], rel=0.04
    )

    mixed_df = mix_sources(docs_df.repartition(5), weights)
    assert mixed_df.columns == docs_df.columns and not uses_python_workers(
        mixed_df, capsys
    )
    assert Counter(mixed_df.select("doc_id", "source").collect()) == +Counter(
        {row[:2]: row.copies for row in plan}
    )


def test_counts_all_words_in_duplicate_rows_and_long_texts(spark):
    plan_df = plan_mix(
        make_corpus(
            spark, [(1, "a", "x y"), (1, "a", "x y"), (2, "a", "z " * 200_000)]
        ),
        round_robin_weights(),
    )
    assert_same_rows(
        plan_df.select("size", "source_size", "copies").collect(),
        [(n, 200_004, 1) for n in (2, 2, 200_000)],
    )


def test_job_allocates_full_word_budget(spark, medium_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(medium_dir, "documents")}
    result = source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in result} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in docs.items()
    }
    total_words = sum(row.size for row in result)
    assert sum(
        {docs[row.doc_id]["source"]: row.target for row in result}.values()
    ) == pytest.approx(total_words)
    sampled_words = Counter()
    for row in result:
        sampled_words[docs[row.doc_id]["source"], row.target] += row.taken
    assert all(
        word_count == pytest.approx(target, rel=0.05)
        for (_, target), word_count in sampled_words.items()
    )
    assert all(row.taken <= 3 * row.size for row in result)


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_corpus(spark, []), round_robin_weights()).collect() == []
