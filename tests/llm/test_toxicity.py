"""Test toxicity scoring on held-out documents. The insults are synthetic nonsense words."""

from __future__ import annotations

import random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedmart.llm.queries import toxicity_scores
from deedmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from deedmart.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, read_table_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_words(random.Random(0), 400)


def sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(rng.choices(VOCABULARY, k=8)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        parts = sentences(rng, rng.randint(1, 30))
        if doc_id % 4 == 0:
            parts[rng.randrange(len(parts))] += " " + rng.choice(
                ["grobnik", "snarf" + random_words(rng, 1)[0]]
            )
        rows.append((doc_id, ". ".join(parts)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (-1, 1), (-2, 1), (5, 7)]
    docs_df = documents(spark, [*rows, rows[0], (None, "x"), (-1, None)])
    return fit_toxicity(
        docs_df, create_local_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    rng = random.Random(2)
    insults = ["éé GROBNIK éé", "a snarfling"]
    texts = [
        "\N{HOUSE BUILDING} "
        + "! ".join([*sentences(rng, 4), insult, *sentences(rng, 3)])
        for insult in insults
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert row.toxicity.score > 0.5
        assert [row.text[start:end] for start, end, _ in row.toxicity.offending] == [
            insults[row.doc_id]
        ]


def test_keeps_non_toxic_edge_case_and_long_texts(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, ".\n".join(sentences(random.Random(3), 20_000))),
        (3, "one"),
    ]
    docs_df = documents(spark, [*clean_rows, (9, "grobnik")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), clean_rows)
    assert score_toxicity(docs_df.filter("text is null"), model).first().toxicity == (
        0,
        [],
    )


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "grobnik")]), untrained_model)
        .first()
        .toxicity.score
        < 0.1
    )


def test_job_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    result = toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in result
    )
    held_out = {
        row.doc_id: row.predicted
        for row in result
        if row.held_out and row.doc_id in labels
    }
    error_count = sum(
        labels[doc_id] != predicted for doc_id, predicted in held_out.items()
    )
    assert error_count <= sum(map(labels.get, held_out)) / 3

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out)}
        for doc_id, toxic in labels.items()
    ]
    texts = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_table_rows(medium_dir, "documents")
    ]
    for table, rows in (("labels", flipped_labels), ("documents", texts)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    assert_same_rows(
        [row[:4] for row in toxicity_scores(spark, str(tmp_path)).collect()],
        [row[:4] for row in result],
    )
