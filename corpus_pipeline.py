"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedmart.llm.expressions import text_or_empty
from deedmart.llm.mixing import mix_sources, round_robin_weights
from deedmart.llm.near_duplicates import drop_near_duplicates
from deedmart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    with_checksums,
)
from deedmart.llm.personal_data import redact_personal_data
from deedmart.llm.queries import read_documents
from deedmart.llm.toxicity import drop_toxic, fit_toxicity, get_training_labels
from deedmart.session import build_session
from deedmart.sources.extract import Extract
from deedmart.storage.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, get_training_labels(Extract(spark, sf_dir).table("labels"))),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]``, adjusting ``n_chars`` if present."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    n_chars = col("n_chars")
    length = F.length(text_or_empty())
    return redact_personal_data(
        docs.withColumn("n_chars", n_chars - length)
    ).withColumn("n_chars", n_chars + length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to round-robin source weights of 1, 2 and 3. Copies keep their id."""
    return mix_sources(docs, round_robin_weights())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its ids, a position in a 1,024-token sequence."""
    return with_checksums(pack_chunks(tokenize_and_chunk(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )
