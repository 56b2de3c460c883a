"""Test the pipeline end to end on a corpus with known cases. All insults, emails and phone numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from deedmart.llm.packing import get_default_tokenizer_path
from deedmart.session import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, random_words


def write_corpus(folder, rows: list[tuple], toxic_ids: set[int]) -> str:
    """Write (doc_id, source, text) rows to the documents table and their toxicity labels to the labels table."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(
                ("source", "text", "lang", *CONFLICTING_COLUMNS), pa.string()
            ),
        }
    )
    documents = [
        {"doc_id": doc_id, "source": source, "text": text}
        for doc_id, source, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, schema), folder / "documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id, *_ in rows
    ]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), folder / "labels.parquet")
    return str(folder)


def test_packed_output_reflects_every_stage(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = random_words(rng, 300)

    def generate_text(num_words: int = 60) -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    # The null source is small enough that mixing upsamples it 3x.
    small_source = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        10: generate_text(),
        11: "write to made.up@example.org or +1 202 555 0100",
    }
    duplicate_rows = [
        (12, None, small_source[10]),
        (10, None, small_source[10]),
        (None, None, small_source[10] + " more"),
    ]
    web_rows = [(n, "web", generate_text()) for n in range(100, 200)]
    toxic_rows = [
        (n, "web", f"{generate_text()}. you grobnik") for n in range(200, 230)
    ]
    rows = [
        *((doc_id, None, text) for doc_id, text in small_source.items()),
        *duplicate_rows,
        *web_rows,
        *toxic_rows,
    ]
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, {doc_id for doc_id, *_ in toxic_rows})
    ).collect()

    copy_counts = Counter(row.doc_id for row in chunks if row.piece == 0)
    assert {
        doc_id: copy_counts.pop(doc_id, 0) for doc_id in small_source
    } == dict.fromkeys(small_source, 3)
    assert (
        set(copy_counts.values()) == {1}
        and set(copy_counts) <= set(range(100, 200))
        and len(copy_counts) > 90
    )
    token_ids = np.frombuffer(
        next(row.ids for row in chunks if row.doc_id == 11), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(get_default_tokenizer_path()).decode(token_ids[:-1])
        == "write to [EMAIL] or [PHONE]"
    )


def test_pii_masking_updates_character_count(spark):
    docs_df = create_local_df(
        spark,
        [("made.up@example.org", 19), ("x", None), (None, 0)],
        "text string, n_chars bigint",
    )
    assert collect_sorted_rows(
        corpus_pipeline.mask_personal_data(spark, docs_df, "")
    ) == [(None, 0), ("[EMAIL]", 7), ("x", None)]


def test_stages_accept_empty_corpus_and_preserve_schema_until_packing(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], set())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert all(result.isEmpty() for result in results)
