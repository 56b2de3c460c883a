"""Exact substring deduplication using per-bucket suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is a short substring selected by content
alone, so identical windows have the same anchor at the same offset. Windows sharing an anchor position form a
*segment*. Segments are shuffled into buckets by anchor, skipping anchors that occur only once. Each bucket gets two
suffix arrays: one for the suffixes starting at the anchor and one for the reversed text before it. Two windows match
if and only if their longest common prefixes (LCPs) in these arrays reach both ends of the window.

Skewed buckets are salted into slices. After deduplication within each slice, the remaining segments are repartitioned
by progressively longer anchors until the anchor spans the whole window. The slice size bounds each task's memory use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from deedmart.llm.blocks import (
    BYTE_PREFIX_MASKS,
    TextBuffer,
    doubling_steps,
    flatten_struct_lists,
    merge_spans,
    find_minimizers,
    run_start_mask,
    iter_text_blocks,
    remove_spans,
)
from deedmart.llm.steps import salt_groups, run_with_shuffle_cleanup, assign_unique_keys
from deedmart.llm.suffix_sort import BASE, Suffixes
from deedmart.operators.frames import union_all
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize, materialize_and_clean_up

ANCHOR_BYTES = 32
SLICE_SEGMENTS = 2048
# Block size in bytes for anchor selection, independent of document length.
SCAN_BYTES = 2**17


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Matching runs on the UTF-8 bytes of the original text. Occurrences may be in the same document and may overlap,
    but never cross a document boundary. All occurrences are removed, including the first.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive ``end``) and the ``kept``
    bytes for each row. Removal may split a multi-byte character. Null text is treated as empty. Each row is a separate
    document even if its id is null or duplicated, so duplicate rows match each other. Other columns are ignored.
    """
    keyed = assign_unique_keys(docs)
    spans = run_with_shuffle_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(keyed.select("key", "text"), window),
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return (
        keyed.drop("row")
        .join(spans, "key", "left")
        .mapInArrow(_remove_spans_from_batches, schema)
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``spans`` covering exactly the repeated windows of each ``key``. Keys with no repeats are omitted."""
    candidates = materialize_and_clean_up(
        texts.sparkSession, lambda: _find_shared_anchors(texts, window)
    )
    segment_schema = "key bigint, part bigint, crowded boolean, start int, lead int, echo int, text binary"
    segments = texts.join(candidates, "key").mapInArrow(
        _extract_segments, segment_schema
    )
    span_dfs = []
    n_offsets = window - min(ANCHOR_BYTES, window) + 1
    while True:
        partitioned = segments.repartition("part").sortWithinPartitions("part")
        result_schema = (
            "key bigint, first int, end int, start int, lead int, text binary"
        )
        results = materialize(
            partitioned.mapInArrow(
                partial(_find_repeats_in_batches, window), result_schema
            )
        )
        span_dfs.append(
            results.filter("first < end").select(
                "key", struct(col("first").alias("start"), "end")
            )
        )
        unresolved = results.filter("text is not null")
        if unresolved.isEmpty():
            return (
                union_all(span_dfs)
                .toDF("key", "span")
                .groupBy("key")
                .agg(collect_set("span").alias("spans"))
            )
        n_offsets = -(-n_offsets // 4)
        segments = _with_longer_anchors(unresolved, window, n_offsets)


def _find_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``segments`` with a non-unique anchor per ``key``, each with its salted partition key ``part``."""
    schema = "key bigint, bucket bigint, start int, lead int, length int, echo int"
    anchors = materialize(texts.mapInArrow(partial(_choose_anchors, window), schema))
    bucket_sizes = materialize(anchors.groupBy("bucket").count().filter("count > 1"))
    shared_anchors = lookup_join(
        anchors, bucket_sizes, ["bucket"], "inner", spread_by="key"
    )
    n_slices = ceil(col("count") / SLICE_SEGMENTS)
    partition_key = xxhash64("bucket", pmod(xxhash64("key", "start"), n_slices))
    segment = struct(
        partition_key.alias("part"),
        (n_slices > 1).alias("crowded"),
        "start",
        "lead",
        "echo",
        "length",
    )
    return shared_anchors.groupBy("key").agg(collect_list(segment).alias("segments"))


def _with_longer_anchors(segments: DataFrame, window: int, n_offsets: int) -> DataFrame:
    """Split segments by the anchor's offset within the window, in ranges of ``n_offsets`` positions.

    Windows in the same range share a substring longer than the anchor, which determines their new bucket.
    """
    min_lead = col("lead") - (length("text") - window)
    range_start = explode(
        sequence(min_lead - min_lead % n_offsets, "lead", lit(n_offsets))
    ).alias("nearest")
    lead = least("lead", col("nearest") + (n_offsets - 1))
    last_lead = greatest(min_lead, "nearest")
    extended_anchor = substring(
        "text", col("lead") - col("nearest") + 1, window - n_offsets + 1
    )
    subsegments = segments.select("*", range_start).select(
        "key",
        xxhash64("nearest", extended_anchor).alias("bucket"),
        xxhash64("key", "start", "nearest").alias("spread"),
        (col("start") + col("lead") - lead).alias("start"),
        lead.alias("lead"),
        substring("text", col("lead") - lead + 1, lead - last_lead + window).alias(
            "text"
        ),
    )
    salted = salt_groups(subsegments, "bucket", SLICE_SEGMENTS, "spread")
    return salted.selectExpr(
        "key",
        "xxhash64(bucket, slice) as part",
        "crowded",
        "start",
        "lead",
        "0 as echo",
        "text",
    )


def _choose_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select anchors and yield each segment's ``start``, ``length`` and ``lead`` (bytes before the anchor)."""
    anchor_size = min(ANCHOR_BYTES, window)
    for rows, block in iter_text_blocks(batches, SCAN_BYTES):
        for scan_offset in range(0, len(block.data) - window + 1, 2 * SCAN_BYTES):
            data = block.data[scan_offset : scan_offset + 2 * SCAN_BYTES + window - 1]
            texts = TextBuffer(data, (block.offsets - scan_offset).clip(0, len(data)))
            hashes = (
                texts.octets() & BYTE_PREFIX_MASKS[min(anchor_size, 8)]
            ) * np.uint64(BASE)
            for step in doubling_steps(8, anchor_size):
                hashes = hashes[:-step] * np.uint64(BASE + 2 * step) + hashes[step:]
            anchor, start, last_start = find_minimizers(
                hashes, window - anchor_size + 1, window, texts.offsets
            )
            bucket = texts.hashes(anchor, np.full(len(anchor), anchor_size))
            end = last_start + window
            keep_idx = np.flatnonzero(
                ~_periodic_repeat_mask(data, bucket, anchor, start, end, window)
            )
            row_idx = np.searchsorted(texts.offsets, start[keep_idx], "right") - 1
            fields = {
                "start": start[keep_idx] + scan_offset - block.offsets[row_idx],
                "lead": (anchor - start)[keep_idx],
                "length": (end - start)[keep_idx],
                "echo": end[np.append(keep_idx, len(end))[1:] - 1] - end[keep_idx],
            }
            columns = {name: values.astype(np.int32) for name, values in fields.items()}
            yield pa.record_batch(
                {
                    "key": rows["key"].take(row_idx),
                    "bucket": bucket[keep_idx].view(np.int64),
                    **columns,
                }
            )


def _periodic_repeat_mask(
    data: np.ndarray,
    bucket: np.ndarray,
    anchor: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the segments that are identical to both immediately preceding segments.

    Text with a short period produces one segment per period. The first two represent the whole run, and the second
    stores the remaining run length in ``echo``.
    """
    matches = ~(
        run_start_mask(bucket)
        | run_start_mask(anchor - start)
        | run_start_mask(end - start)
    )
    matches[1:] &= start[1:] == end[:-1] - window + 1
    for first, stop in np.flatnonzero(
        np.diff(matches, prepend=False, append=False)
    ).reshape(-1, 2):
        run_bytes = data[start[first - 1] : end[stop - 1]]
        period = start[first] - start[first - 1]
        mismatches = np.append(0, np.cumsum(run_bytes[period:] != run_bytes[:-period]))
        matches[first:stop] = (
            mismatches[start[first:stop] - start[first]]
            == mismatches[end[first:stop] - start[first]]
        )
    return matches & np.roll(matches, 1)


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_blocks(batches):
        offsets, fields = flatten_struct_lists(rows["segments"])
        row_idx = np.repeat(np.arange(len(rows)), np.diff(offsets))
        starts, data = texts.offsets[row_idx] + fields["start"], texts.data.tobytes()
        bounds = zip(
            starts.tolist(), (starts + fields.pop("length")).tolist(), strict=True
        )
        yield pa.record_batch(
            {
                "key": rows["key"].take(row_idx),
                **fields,
                "text": [data[a:b] for a, b in bounds],
            }
        )


def _find_repeats_in_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into blocks that never split a ``part``, and find the repeats in each block."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), 2 * SLICE_SEGMENTS):
            rows = pa.concat_batches(
                [*pending, batch.slice(offset, 2 * SLICE_SEGMENTS)]
            )
            last_part_start = np.flatnonzero(run_start_mask(rows["part"].to_numpy()))[
                -1
            ]
            pending = [rows.slice(last_part_start)]
            if last_part_start:
                yield _find_repeats_in_block(rows.slice(0, last_part_start), window)
    yield from (_find_repeats_in_block(rows, window) for rows in pending)


def _find_repeats_in_block(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the span from ``first`` to ``end`` covered by each segment's repeated windows.

    The span is contiguous because every window contains the anchor. In skewed buckets, one copy of each distinct
    segment retains its ``text`` for comparison with other slices in a later pass.
    """
    texts = TextBuffer.of(rows["text"])
    start, lead, periodic_tail = (
        rows[name].to_numpy() for name in ("start", "lead", "echo")
    )
    anchors = texts.offsets[:-1] + lead
    suffix_len = texts.offsets[1:] - anchors
    part_sizes = np.diff(
        np.flatnonzero(np.append(run_start_mask(rows["part"].to_numpy()), True))
    )
    forward, lcp_after = Suffixes(texts.data, anchors, suffix_len, part_sizes).sort()
    backward, lcp_before = Suffixes(
        texts.data[::-1], len(texts.data) - anchors, lead, part_sizes
    ).sort()
    backward_rank = np.argsort(backward)[forward]

    def find_matches(
        differs_before: np.ndarray, differs_after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return consecutive pairs of segments that share an LCP interval in both suffix arrays."""
        intervals = (
            np.cumsum(differs_after) * (len(rows) + 1)
            + np.cumsum(differs_before)[backward_rank]
        )
        order = np.argsort(intervals, kind="stable")
        duplicate_idx = np.flatnonzero(~run_start_mask(intervals[order]))
        return forward[order[duplicate_idx - 1]], forward[order[duplicate_idx]]

    before = np.zeros(len(rows), np.int32)
    after = np.zeros(len(rows), np.int32)
    for offset in range(window - suffix_len.max(), lead.max() + 1):
        repeated = np.concatenate(
            find_matches(lcp_before < offset, lcp_after < window - offset)
        )
        before[repeated] = offset
        after[repeated] = np.maximum(after[repeated], window - offset)
    before = np.where(periodic_tail, lead, before)
    after = np.where(periodic_tail, suffix_len + periodic_tail, after).astype(np.int32)

    def has_mismatch(lcp: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return lcp < np.maximum(lengths, np.roll(lengths, 1))

    unresolved = rows["crowded"].to_numpy(False)
    unresolved[
        find_matches(
            has_mismatch(lcp_before, lead[backward]),
            has_mismatch(lcp_after, suffix_len[forward]),
        )[1]
    ] = False
    text = rows["text"].take(pa.array(np.arange(len(rows)), mask=~unresolved))
    spans = {
        "key": rows["key"],
        "first": start + lead - before,
        "end": start + lead + after,
    }
    return pa.record_batch(
        {**spans, "start": start, "lead": lead, "text": text}
    ).filter(unresolved | (after > 0))


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_blocks(batches):
        offsets, spans = flatten_struct_lists(rows["spans"])
        merged = [
            merge_spans(spans["start"][a:b], spans["end"][a:b])
            for a, b in pairwise(offsets)
        ]
        kept = [
            remove_spans(texts.data[a:b], *bounds)
            for (a, b), bounds in zip(pairwise(texts.offsets), merged)
        ]
        span_structs = pa.StructArray.from_arrays(
            list(np.hstack(merged)), ["start", "end"]
        )
        removed = pa.ListArray.from_arrays(
            np.cumsum([0, *(len(starts) for starts, _ in merged)]), span_structs
        )
        n_bytes = np.diff(texts.offsets)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": n_bytes,
                "removed": removed,
                "kept": kept,
            }
        )
