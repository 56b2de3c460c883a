"""Executor-side text processing: tokenisation and 64-bit hashing of UTF-8 blocks stored as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2**19
# Per-row overhead counted towards the block size, which limits the row count when texts are very short.
ROW_BYTES = 256

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


class TextBuffer:
    """A contiguous buffer of concatenated texts: text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lower-cased."""
        return TextBuffer(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.offsets,
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the byte runs selected by ``mask``, split at text boundaries."""
        before = np.append(False, mask)
        after = np.append(mask, False)
        is_boundary = before != after
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each lower-cased word, and the per-text offsets into those hashes."""
        starts, ends = self.words()
        return self.lower().hashes(starts, ends - starts), np.searchsorted(
            starts, self.offsets
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian 64-bit integer."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span. Spans must be non-empty."""
        chunks = self.octets()
        sums = mix64(
            chunks[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        span_idx, chunk_idx = enumerate_counts((lengths - 1) // 8)
        chunk_offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[starts[span_idx] + chunk_offsets]
            & BYTE_PREFIX_MASKS[np.minimum(lengths[span_idx] - chunk_offsets, 8)]
        )
        np.add.at(
            sums, span_idx, mix64(mix64(tail_chunks) + chunk_offsets.astype(np.uint64))
        )
        return mix64(sums)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` bytes in the ``text`` column."""
    for batch in filter(len, batches):
        block_ids = (
            TextBuffer.of(batch["text"]).offsets[:-1]
            + ROW_BYTES * np.arange(len(batch))
        ) // block_bytes
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(block_ids)), len(batch)]
        ):
            rows = batch.slice(start, end - start)
            yield rows, TextBuffer.of(rows["text"])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per n-gram of ``length`` consecutive hashes."""
    for step in doubling_steps(1, length):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


def find_minimizers(
    hashes: np.ndarray, width: int, window_size: int, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find each window's minimizer: the leftmost minimum among its first ``width`` hashes.

    A window covers ``window_size`` positions between two ``offsets``, and identical windows select the same minimizer.
    Returns each minimizer's position, and the starts of the first and last windows that selected it.
    """
    index_mask = np.uint64(2**32 - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(1, width):
        packed = np.minimum(packed[:-step], packed[step:])
    text_idx, distance_from_end = enumerate_counts(
        np.minimum(np.diff(offsets), window_size - 1)
    )
    is_valid = np.ones(offsets[-1], bool)
    is_valid[offsets[text_idx + 1] - 1 - distance_from_end] = False
    is_valid = is_valid[: len(packed)]
    boundaries = np.flatnonzero(
        np.append(run_start_mask(packed) | run_start_mask(is_valid), True)
    )
    first = boundaries[:-1][is_valid[boundaries[:-1]]]
    last = boundaries[1:][is_valid[boundaries[:-1]]] - 1
    return (packed[first] & index_mask).astype(np.int64), first, last


def doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that combine spans of ``width`` positions pairwise into spans of ``target_width``."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, n)`` with ``n < counts[i]``, in order, as two arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def remove_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Return the bytes of ``text`` with the given spans removed. Spans must be sorted and disjoint."""
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def flatten_struct_lists(
    column: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into row offsets and one array per field."""
    entries = column.flatten()
    offsets = np.append(0, np.cumsum(column.value_lengths().fill_null(0)))
    return offsets, {
        field.name: entries.field(field.name).to_numpy(False) for field in entries.type
    }
