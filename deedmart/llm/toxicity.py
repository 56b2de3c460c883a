"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A logistic model scores each sentence from its word and word-prefix features. A document is toxic if any of its
sentences is, so the document score is the noisy-OR of the sentence scores. Training fits this score to the labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    count_if,
    crc32,
    desc,
    log,
    row_number,
    transform,
    when,
    xxhash64,
)

from deedmart.llm.blocks import (
    BYTE_PREFIX_MASKS,
    TextBuffer,
    flatten_struct_lists,
    run_start_mask,
    iter_text_blocks,
)
from deedmart.llm.expressions import bind_once, text_or_empty, words
from deedmart.llm.label_model import sigmoid
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import (
    materialize,
    materialize_with_count,
    releasing_scratch,
)

# Prefix lengths, in bytes, used as features in addition to the whole word.
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
# Prior standard deviation of a feature's weight, per nat of significance. Keeps spurious features' weights near zero.
PRIOR_SPREAD = 0.45
# Fraction of sentences masked in each training step, so that co-occurring words learn to predict independently.
DROPOUT = 0.5
TRAINING_STEPS = 400
# These upper bounds ensure that a text with no predictive features scores low regardless of its length.
MAX_BIAS, MAX_LENGTH_WEIGHT = -2.5, -1.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"


class Sentences:
    """Sentences in a block of texts, split on ``.``, ``!``, ``?`` and newlines. Each has at least one word."""

    def __init__(self, texts: TextBuffer) -> None:
        data = texts.lower().data
        is_accented_upper = (data[:-1] == 0xC3) & (data[1:] - np.uint8(0x80) < 0x1F)
        data[1:] += is_accented_upper * np.uint8(32)
        self._texts = TextBuffer(data, texts.offsets)
        self._starts, ends = self._texts.runs(
            (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
        )
        self._lengths = ends - self._starts

        is_boundary = np.append(
            (data == ord("."))
            | (data == ord("!"))
            | (data == ord("?"))
            | (data == ord("\n")),
            True,
        )
        is_boundary[texts.offsets] = True
        is_sentence_start = np.zeros(len(ends) + 1, bool)
        is_sentence_start[
            np.searchsorted(self._starts, np.flatnonzero(is_boundary))
        ] = True
        self._sentence_of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.starts = self._starts[is_sentence_start[:-1]]
        self.ends = ends[is_sentence_start[1:]]
        self.document = np.searchsorted(texts.offsets, self.starts, "right") - 1
        self.counts = np.bincount(self.document, minlength=len(texts.offsets) - 1)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of feature hashes and their sentence indices, for whole words and then each prefix length."""
        yield self._texts.hashes(self._starts, self._lengths), self._sentence_of_word
        prefixes = self._texts.octets()[self._starts]
        lengths = self._lengths
        sentence_idx = self._sentence_of_word
        for size in PREFIX_BYTES:
            long_enough = np.flatnonzero(lengths >= size)
            prefixes = prefixes[long_enough]
            lengths = lengths[long_enough]
            sentence_idx = sentence_idx[long_enough]
            yield (prefixes & BYTE_PREFIX_MASKS[size]) * _HASH_MULTIPLIER, sentence_idx

    def hits(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every match against the sorted ``vocabulary``."""
        shift = np.uint64(46)
        prefilter = np.zeros(2**18, bool)
        prefilter[vocabulary >> shift] = True
        matches = []
        for hashes, sentence_idx in self.features():
            candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
            feature_idx = np.searchsorted(vocabulary, hashes[candidates])
            is_match = vocabulary.take(feature_idx, mode="clip") == hashes[candidates]
            matches.append((sentence_idx[candidates[is_match]], feature_idx[is_match]))
        return tuple(np.hstack(matches))


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: log odds are the bias plus the feature weights, adjusted for document length.

    Without the length adjustment, harmless chance matches in a very long text would add up to a toxic score.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float

    def judge(self, texts: TextBuffer) -> pa.StructArray:
        """Return the toxicity score and offending sentence spans for each text."""
        sentences = Sentences(texts)
        sentence_idx, feature_idx = sentences.hits(self.vocabulary)
        weight_sums = np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.document)
        )
        log_odds = (
            self.bias
            + weight_sums
            + self.length_weight * np.log(sentences.counts[sentences.document])
        )
        hazards = np.logaddexp(0, log_odds)
        total_hazard = np.bincount(sentences.document, hazards, len(sentences.counts))
        scores = 1 - np.exp(-total_hazard)

        max_hazard = np.zeros(len(scores))
        np.maximum.at(max_hazard, sentences.document, hazards)
        is_salient = (log_odds >= 0) | (hazards >= max_hazard[sentences.document] / 2)
        offending = np.flatnonzero((scores >= 0.5)[sentences.document] & is_salient)
        doc_idx = sentences.document[offending]
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).astype(np.int32)

        doc_starts = to_char_offsets(texts.offsets[doc_idx])
        bounds = [
            to_char_offsets(offsets[offending]) - doc_starts
            for offsets in (sentences.starts, sentences.ends)
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, sigmoid(log_odds[offending])], ["start", "end", "score"]
        )
        spans_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(scores) + 1)), spans
        )
        return pa.StructArray.from_arrays(
            [scores, spans_by_doc], ["score", "offending"]
        )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return crc32(doc_id.cast("string")) % 5 == 0


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels of documents outside the holdout set."""
    return labels.filter(~is_held_out(col("doc_id")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_features: int = 2_048,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents that have a ``toxic`` label of 0 or 1.

    Args:
        labels: ``doc_id`` and ``toxic`` columns. Rows with nulls are ignored, and conflicting labels resolve to 1.
        max_documents: Maximum number of labelled documents to train on, sampled by a hash of their ID.
        max_features: Maximum vocabulary size. The most discriminative features are selected.

    If there are no toxic examples, the model scores every text close to 0.
    """
    with releasing_scratch():
        sample = materialize(_build_training_sample(docs, labels, max_documents))
        vocabulary, significance = _select_vocabulary(sample, max_features)
        schema = "doc_id bigint, toxic int, sentences bigint, hits array<struct<sentence: bigint, feature: bigint>>"
        bags = (
            sample.mapInArrow(partial(_build_feature_bags, vocabulary), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    return _train(vocabulary, significance, bags)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct with a ``score`` from 0 to 1 and, if it is at least 0.5, the ``offending`` sentences.

    A sentence is offending if it is toxic on its own or contributes at least half as much as the top-scoring one.
    Each has a ``start`` and exclusive ``end`` in code points, and its own ``score``. Each row is scored independently,
    using only its full ``text``. Null texts and texts with no words score 0. Any existing ``toxicity`` is replaced.
    """
    return docs.withColumn("toxicity", _predict_toxicity(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below 0.5, unchanged."""
    return docs.filter(_predict_toxicity(model)["score"] < 0.5)


def _predict_toxicity(model: ToxicityModel) -> Column:
    def predict(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.judge(texts)
                for _, texts in iter_text_blocks([pa.record_batch({"text": column})])
            ]
        )

    return arrow_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled texts and remove most near-duplicates, whose shared words would falsely appear predictive."""
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched, count = materialize_with_count(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Prefilter by hash so that only likely candidates reach the single task that selects the lowest hashes.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = materialize(
        matched.filter(sample_key * count <= 2 * max_documents)
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))

    def hash_shingles(tokens: Column) -> Column:
        return transform(tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, 3)))

    signature = bind_once(
        bind_once(words(col("text")), hash_shingles),
        lambda hashes: array(array_min(hashes), array_max(hashes)),
    )
    sample = lookup_join(
        texts, sampled_labels, ["doc_id"], "inner", spread_by="text"
    ).withColumn("extremes", signature)
    for dedupe_key in (col("doc_id"), col("extremes")[0], col("extremes")[1]):
        rank = row_number().over(
            Window.partitionBy("toxic", dedupe_key).orderBy("doc_id", xxhash64("text"))
        )
        sample = sample.withColumn("place", rank).filter("place = 1")
    return sample.select(col("doc_id").cast("bigint"), "toxic", "text")


def _select_vocabulary(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity, sorted by hash, and their log-likelihood ratios."""
    (base_rate,) = sample.agg(
        (count_if(col("toxic") == 1) + 0.5) / (F.count("*") + 1)
    ).first()
    counts = sample.mapInArrow(
        _count_features, "feature bigint, toxic bigint, total bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic_rate = col("toxic") / col("total")
    non_toxic_term = when(
        toxic_rate < 1, (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    significance = (
        col("total") * (toxic_rate * log(toxic_rate / base_rate) + non_toxic_term)
    ).alias("significance")
    candidates = totals.filter(
        (col("toxic") >= 2) & (toxic_rate >= min(2 * base_rate, (1 + base_rate) / 2))
    )
    top_rows = (
        candidates.select("feature", significance)
        .orderBy(desc("significance"), "feature")
        .take(max_features)
    )
    features = np.array([row.feature for row in top_rows], np.int64).view(np.uint64)
    return (
        np.sort(features),
        np.array([row.significance for row in top_rows])[np.argsort(features)],
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each feature, per block."""
    for batch, texts in iter_text_blocks(batches):
        sentences = Sentences(texts)
        hashes, sentence_idx = map(
            np.concatenate, zip(*sentences.features(), strict=True)
        )
        features, feature_idx = np.unique(hashes, return_inverse=True)
        pairs = np.sort(feature_idx * len(batch) + sentences.document[sentence_idx])
        feature_idx, doc_idx = np.divmod(pairs[run_start_mask(pairs)], len(batch))
        toxic_counts = np.bincount(
            feature_idx[batch["toxic"].to_numpy()[doc_idx] == 1],
            minlength=len(features),
        )
        yield pa.record_batch(
            {
                "feature": features.view(np.int64),
                "toxic": toxic_counts,
                "total": np.bincount(feature_idx),
            }
        )


def _build_feature_bags(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as its sentence count and the vocabulary matches in each sentence."""
    for batch, texts in iter_text_blocks(batches):
        sentences = Sentences(texts)
        sentence_idx, feature_idx = sentences.hits(vocabulary)
        order = np.lexsort((feature_idx, sentence_idx))
        doc_idx = sentences.document[sentence_idx[order]]
        sentence_in_doc = (
            sentence_idx[order]
            - (np.cumsum(sentences.counts) - sentences.counts)[doc_idx]
        )
        entries = pa.StructArray.from_arrays(
            [sentence_in_doc, feature_idx[order]], ["sentence", "feature"]
        )
        hits = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(batch) + 1)), entries
        )
        label_cols = {"doc_id": batch["doc_id"], "toxic": batch["toxic"]}
        yield pa.record_batch(
            {**label_cols, "sentences": sentences.counts, "hits": hits}
        ).filter(sentences.counts > 0)


def _train(
    vocabulary: np.ndarray, significance: np.ndarray, bags: pa.Table
) -> ToxicityModel:
    """Maximise the L2-regularised noisy-OR likelihood with Adam. Sentences with no known features are only counted."""
    labels = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    offsets, hits = flatten_struct_lists(bags["hits"].combine_chunks())
    hit_to_bag = np.repeat(np.arange(len(bags)), np.diff(offsets))
    is_first_hit = run_start_mask(hit_to_bag) | run_start_mask(hits["sentence"])
    hit_to_instance = np.cumsum(is_first_hit) - 1
    # Add one extra instance per bag to represent all of its sentences that have no hits.
    bag_idx = np.append(hit_to_bag[is_first_hit], np.arange(len(bags)))
    multiplicity = np.append(
        np.ones(is_first_hit.sum()),
        sentence_counts - np.bincount(hit_to_bag[is_first_hit], minlength=len(bags)),
    )
    log_length = np.log(sentence_counts[bag_idx])

    parameters = np.append(np.zeros(len(vocabulary)), [MAX_BIAS, MAX_LENGTH_WEIGHT])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    l2_penalty = (PRIOR_SPREAD * significance) ** -2.0
    rng = np.random.default_rng(0)
    for step in range(TRAINING_STEPS):
        weights, (bias, length_weight) = parameters[:-2], parameters[-2:]
        keep_mask = rng.random(len(bag_idx)) >= DROPOUT
        weight_sums = keep_mask * np.bincount(
            hit_to_instance, weights[hits["feature"]], len(bag_idx)
        )
        log_odds = bias + weight_sums + length_weight * log_length
        hazard = np.bincount(
            bag_idx, multiplicity * np.logaddexp(0, log_odds), len(bags)
        ).clip(1e-12, 50)
        logit_grad = (
            np.where(labels, -1 / np.expm1(hazard), 1.0)[bag_idx]
            * multiplicity
            * sigmoid(log_odds)
        )
        weight_grad = (
            np.bincount(
                hits["feature"], (keep_mask * logit_grad)[hit_to_instance], len(weights)
            )
            + l2_penalty * weights
        )
        gradient = np.append(weight_grad, [logit_grad.sum(), logit_grad @ log_length])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            0.2
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        parameters[-2:] = np.minimum(parameters[-2:], [MAX_BIAS, MAX_LENGTH_WEIGHT])
    return ToxicityModel(vocabulary, parameters[:-2], *parameters[-2:])
