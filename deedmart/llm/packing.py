"""Pack tokenized documents into as few training sequences as possible.

Spark builds a histogram of chunk lengths, from which ``bin_plan`` computes a bin packing plan for the whole corpus.
Each chunk is then joined to its slot by its length and its rank among the chunks of that length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from deedmart.llm.bin_plan import Pattern, plan_bins
from deedmart.llm.blocks import TextBuffer, enumerate_counts, iter_text_blocks
from deedmart.llm.expressions import text_or_empty
from deedmart.operators.skew import lookup_join
from deedmart.session import create_local_df, get_shuffle_partitions
from deedmart.storage.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Each distinct word is tokenized once per text block of roughly this size.
VOCABULARY_BYTES = 40 * 2**20

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Lookup table of the bytes that can't start a UTF-8 whitespace character.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` tokens; only chunk 0 may be shorter.

    Returns ``doc_id``, the chunk index as ``piece``, its ``start`` in the document, its ``length``, and its token
    ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``. Every row is a document,
    even if its id is null or duplicated, so all copies in a data mix are packed. Other columns are ignored. The
    tokenizer is broadcast, so executors don't need its file.
    """
    tokenizer_path = Path(tokenizer_file or get_default_tokenizer_path())
    definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text("utf-8")
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id), schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between chunks.

    Requires the first four columns of :func:`tokenize_and_chunk`. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get their own slot. The chunk lengths in
    each sequence depend only on the data; which chunk of a given length fills a slot also depends on input partitioning.
    """
    spark = chunks.sparkSession
    # Salt the ranking window so that common lengths and duplicate rows don't skew a single task.
    salt = pmod(
        xxhash64(monotonically_increasing_id()), get_shuffle_partitions(spark)
    ).alias("stripe")
    unassigned = chunks.drop("sequence_id", "offset")
    salted = materialize(
        unassigned.select(struct("*").alias("row"), col("length").cast("bigint"), salt)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    salt_counts = materialize(
        salted.groupBy("length", "stripe").count().withColumn("earlier", rank_offset)
    )
    histogram = dict(
        salt_counts.groupBy("length").agg(F.sum("count")).take(capacity + 1)
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    local_rank = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row.doc_id", "row.piece")
    )
    numbered = salted.withColumn("within", local_rank)
    ranked = lookup_join(
        numbered,
        salt_counts,
        ["length", "stripe"],
        "inner",
        spread_by="within",
        key_source=salted,
    )
    slot_index = col("earlier") + col("within") - 1 - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_index >= 0)
        & (slot_index < col("ranks"))
    )
    return ranked.join(
        broadcast(_build_slot_table(spark, plan_bins(histogram, capacity))),
        join_condition,
    ).select(
        "row.*",
        (col("first_sequence") + floor(slot_index / col("each"))).alias("sequence_id"),
        (col("first_offset") + slot_index % col("each") * col("slot_length")).alias(
            "offset"
        ),
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each chunk's token ids."""
    return chunks.withColumn("ids_crc32", crc32("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets`` in order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(spark: SparkSession, plan: Mapping[Pattern, int]) -> DataFrame:
    """Map each length's rank ranges to sequences and offsets. The plan has a few patterns per length at any chunk count."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, bin_count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            chunks_per_bin = len(list(run))
            slots.append(
                (
                    length,
                    next_rank[length],
                    bin_count * chunks_per_bin,
                    chunks_per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += bin_count * chunks_per_bin
            offset += length * chunks_per_bin
        sequence_id += bin_count
    columns = (
        "slot_length",
        "first_rank",
        "ranks",
        "each",
        "first_sequence",
        "first_offset",
    )
    return create_local_df(
        spark, slots, ", ".join(f"{name} bigint" for name in columns)
    )


class WordEncoder:
    """Produces the same token ids as a byte-level BPE tokenizer while encoding each distinct word only once.

    This works because such a tokenizer always starts a new token at a space followed by a non-whitespace character.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            self._tokenizer.normalizer
            or not is_byte_level
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "packing needs a byte-level BPE tokenizer that leaves its input as it is"
            )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, in order."""
        texts = TextBuffer.of(column)
        word_offsets = []
        block_offset = 0
        for _, block in iter_text_blocks([pa.record_batch({"text": column})]):
            word_offsets.append(
                (block_offset + _find_word_starts(block)).astype(np.int32)
            )
            block_offset += len(block.data)
        word_offsets = np.concatenate([*word_offsets, [block_offset]], dtype=np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, texts.data))
        ).dictionary_encode()
        token_ids = self._encode_words(TextBuffer.of(words.dictionary))
        indices = words.indices
        for start, end in pairwise(
            np.searchsorted(word_offsets, texts.offsets.astype(np.int32))
        ):
            yield token_ids.take(indices[start:end]).values.to_numpy()

    def _encode_words(self, words: TextBuffer) -> pa.ListArray:
        """Encode runs of words together, then split the token ids by word using each token's byte length."""
        starts, data = words.offsets[:-1], words.data
        continues_run = (data[starts] == ord(" ")) & _IS_WORD_START_BYTE[
            data[np.minimum(starts + 1, words.offsets[1:] - 1)]
        ]
        continues_run[::256] = False
        runs = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([*starts[~continues_run], len(data)])
        )
        encoded = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in runs
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), _TOKEN_ID_DTYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), words.offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets, token_ids)


def _find_word_starts(texts: TextBuffer) -> np.ndarray:
    """Return the byte offsets of each text's start and of each space followed by a byte that can't start whitespace."""
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[:-2] = (texts.data[:-1] == ord(" ")) & _IS_WORD_START_BYTE[texts.data[1:]]
    is_start[texts.offsets - 1] = False
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start[:-1])


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    end_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    for vocab_batch, _ in iter_text_blocks(batches, VOCABULARY_BYTES):
        encoder = encoder or WordEncoder(definition.value)
        tokenized_docs = encoder.encode(vocab_batch["text"])
        for rows, _ in iter_text_blocks([vocab_batch]):
            encoded = [
                ids.tobytes() + end_bytes for ids in islice(tokenized_docs, len(rows))
            ]
            token_counts = np.array(list(map(len, encoded))) // _TOKEN_ID_DTYPE.itemsize
            row_indices, chunk_indices = enumerate_counts(-(-token_counts // capacity))
            stop = (
                (token_counts[row_indices] - 1) % capacity
                + 1
                + chunk_indices * capacity
            )
            start = np.maximum(stop - capacity, 0)
            ids = [
                encoded[i][lo:hi]
                for i, lo, hi in zip(
                    row_indices,
                    start * _TOKEN_ID_DTYPE.itemsize,
                    stop * _TOKEN_ID_DTYPE.itemsize,
                    strict=True,
                )
            ]
            position_columns = {
                "piece": chunk_indices.astype(np.int32),
                "start": start,
                "length": stop - start,
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    **position_columns,
                    "ids": ids,
                }
            )
