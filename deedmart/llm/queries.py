"""Corpus jobs. Each applies one operator, with production settings, to a full table in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from deedmart.llm.mixing import plan_mix, round_robin_weights
from deedmart.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from deedmart.llm.neighbours import find_nearest_neighbours
from deedmart.llm.packing import tokenize_and_chunk, pack_chunks, with_checksums
from deedmart.llm.personal_data import HIGH_CONFIDENCE_TYPES, find_personal_data
from deedmart.llm.quality_rules import BASE_RULES, apply_quality_rules
from deedmart.llm.repeated_bytes import remove_repeated_bytes
from deedmart.llm.toxicity import (
    fit_toxicity,
    is_held_out,
    score_toxicity,
    get_training_labels,
)
from deedmart.llm.url_filter import filter_urls, create_rule_table
from deedmart.operators.skew import repartition_across_cores
from deedmart.sources.extract import Extract


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% similarity of two-word shingles and keep the first document in each cluster."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, card numbers and phone numbers per document, and list all PII spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(confident_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    confident_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_TYPES),
        sha2(format_spans(confident_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail status and failed rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *[f"measures.{name}" for name in metric_names],
        arrays_overlap("failed_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, score every document and identify its toxic sentences."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, get_training_labels(Extract(spark, data_dir).table("labels"))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.offending",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a 1,024-token sequence."""
    return pack_chunks(
        with_checksums(tokenize_and_chunk(read_documents(spark, data_dir))).drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching site rule, falling back to generic path patterns."""
    return filter_urls(
        Extract(spark, data_dir).table("pages"), create_rule_table(spark)
    ).select(
        "row.page_id",
        "host",
        "path",
        when(~col("generic"), col("rule")).alias("rule"),
        "verdict",
        when(col("generic"), col("rule")).alias("generic_rule"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words sampled per document, with source weights 1, 2 and 3 assigned round-robin."""
    return plan_mix(read_documents(spark, data_dir), round_robin_weights()).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
    )


def repeated_bytes_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self-matches, for each ``vec_id`` divisible by 20."""
    vectors = Extract(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if it is too small to split, since text processing is expensive per row."""
    return repartition_across_cores(
        Extract(spark, data_dir).table("documents"), "doc_id"
    )
