"""A Parquet table with numbered, atomic commits whose cost is proportional to the data they change."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from deedmart.operators.dedupe import first_per_key
from deedmart.operators.frames import union_all
from deedmart.operators.sieve import split_by_bloom_filter
from deedmart.operators.skew import estimate_size_bytes, null_safe_join
from deedmart.session import create_local_df
from deedmart.storage import files
from deedmart.storage.parquet import write_parquet

# Target size of a key range. A range is split once it exceeds twice this size.
RANGE_BYTES = 256 * 2**20
# The newest parts of a range are compacted into one when its part count exceeds this limit.
MAX_PARTS = 8
# Number of snapshots to retain, including the current one.
KEPT_STATES = 2
# Base parts totaling at least this size are Bloom-filtered before a join to avoid shuffling rows that can't match.
MIN_SIFTED_BYTES = 8 * 2**20

_MANIFEST = "_MANIFEST"
_MIN_KEY = -(2**63)


class _KeyRange(NamedTuple):
    """The keys from ``low`` up to the next range. ``parts`` maps data folders to their sizes, oldest first."""

    low: int
    parts: dict[str, int]
    size_when_split: int = 0


@dataclass(frozen=True)
class _Snapshot:
    """The table state after commit ``number``. ``changes`` lists the folders holding that commit's rows."""

    number: int = -1
    ranges: Sequence[_KeyRange] = (_KeyRange(_MIN_KEY, {}),)
    changes: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {
            *self.changes,
            *(part for key_range in self.ranges for part in key_range.parts),
        }


class CommittedTable:
    """A table stored as one subfolder per commit. A commit becomes visible once its manifest is written.

    An interrupted write leaves the table unchanged, and repeating a completed commit ID is a no-op, which
    makes the table an exactly-once sink for micro-batches. Concurrent writers are not supported.

    Without ``keys``, a commit appends rows. With ``keys``, it is an upsert and contains only the changed rows,
    one per key. Rows are range-partitioned by the first key, so commits and key lookups touch only the
    relevant ranges.

    A writer deletes only the obsolete files it wrote itself. :meth:`unused_folders` lists those of earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.keys = list(keys)
        self._own: dict[files.ManagedFolder, set[str]] = {}

    def next_commit(self) -> int:
        """Return the ID following the last completed commit, or 0 for a new table."""
        return max(self._manifests(), default=-1) + 1

    def notes(self) -> Mapping:
        """Return the accumulated commit metadata, with the latest value for each key."""
        return self._state().notes

    def commit(self, df: DataFrame, commit_id: int, **metadata: object) -> None:
        """Commit ``df`` with optional ``metadata``. Do nothing if the table has already reached ``commit_id``."""
        snapshot = self._state()
        if commit_id > snapshot.number:
            self._commit(snapshot, df, commit_id, metadata)

    def start(self, df: DataFrame, reference_df: DataFrame, **metadata: object) -> None:
        """Initialize a keyed table with ``df`` as commit 0. Do nothing if the table already has a commit.

        ``reference_df`` is a materialized DataFrame with the same keys and roughly the same size. Range boundaries
        are computed from it up front, so a large table doesn't have to be rewritten just to split it.
        """
        if self.next_commit():
            return
        lower_bounds, num_ranges = [_MIN_KEY], estimate_size_bytes(
            reference_df
        ) // RANGE_BYTES
        if num_ranges > 1:
            lower_bounds = sorted(
                {
                    _MIN_KEY,
                    *self._borders(reference_df, lower_bounds, {_MIN_KEY: num_ranges}),
                }
            )
        self._commit(
            _Snapshot(ranges=[_KeyRange(low, {}) for low in lower_bounds]),
            df,
            0,
            metadata,
        )

    def _commit(
        self, snapshot: _Snapshot, df: DataFrame, commit_id: int, metadata: Mapping
    ) -> None:
        commit_folder = files.ManagedFolder(
            self.spark, self.folder, f"{commit_id:012d}"
        )
        self._own[commit_folder] = set()
        versioned_df = df.to(self.schema).withColumn(
            "_commit", lit(commit_id).cast("bigint")
        )
        new_parts = self._write(
            versioned_df,
            commit_folder,
            "changes",
            [key_range.low for key_range in snapshot.ranges],
        )
        ranges = [
            old._replace(parts=old.parts | new_parts.get(old.low, {}))
            for old in snapshot.ranges
        ]
        changes = [part for parts in new_parts.values() for part in parts]
        snapshot = _Snapshot(
            commit_id,
            self._compact(ranges, commit_folder),
            changes,
            {**snapshot.notes, **metadata},
        )
        files.create_text(
            self.spark,
            f"{commit_folder.path}/{_MANIFEST}",
            json.dumps(asdict(snapshot)),
        )
        self._remove_own_superseded()

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the output of a stateful micro-batch.

        A replay of an already committed batch is still evaluated, since Spark only saves its state if it runs.
        """
        if batch_id < self.next_commit():
            batch.write.format("noop").mode("overwrite").save()
        else:
            self.commit(batch, batch_id)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the retained snapshot preceding commit ``before``.

        ``among`` restricts the result to its keys and must include the first key column. Only the matching ranges
        are scanned, and they are filtered before their parts are merged.
        """
        ranges = self._state(before).ranges
        if among is not None and len(ranges) > 1:
            bounds_df = among.select(
                self._range_of([key_range.low for key_range in ranges])
            ).distinct()
            matched_bounds = {low for (low,) in bounds_df.collect()}
            ranges = [
                key_range for key_range in ranges if key_range.low in matched_bounds
            ]
        return self._combine([key_range.parts for key_range in ranges], among).select(
            *self.schema.names
        )

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read the rows inserted or updated by a retained commit."""
        return self._scan(self._state(commit_id + 1).changes).select(*self.schema.names)

    def unused_folders(self) -> list[str]:
        """List the folders that no retained snapshot references. They are safe to delete while no writer is active."""
        stored_parts = set(files.find_paths(self.spark, self.folder, "*/*/_range=*"))
        return [
            f"{self.folder}/{part}" for part in sorted(stored_parts - self._needed())
        ]

    def _manifests(self) -> dict[int, str]:
        return {
            int(path.partition("-")[0]): path
            for path in files.find_paths(self.spark, self.folder, f"*/{_MANIFEST}")
        }

    def _state(self, before: int | None = None) -> _Snapshot:
        manifests = self._manifests()
        prior_manifests = [
            path
            for commit_id, path in manifests.items()
            if before is None or commit_id < before
        ]
        if len(manifests) - len(prior_manifests) >= KEPT_STATES:
            raise LookupError(
                f"{self.folder} no longer has its state before commit {before}"
            )
        return self._load(prior_manifests[-1]) if prior_manifests else _Snapshot()

    def _load(self, manifest_path: str) -> _Snapshot:
        manifest = json.loads(
            files.read_text(self.spark, f"{self.folder}/{manifest_path}")
        )
        return _Snapshot(
            **manifest
            | {"ranges": [_KeyRange(*key_range) for key_range in manifest["ranges"]]}
        )

    def _needed(self) -> set[str]:
        manifests = list(self._manifests().values())[-KEPT_STATES:]
        return set(manifests).union(
            *(self._load(manifest).folders() for manifest in manifests)
        )

    def _remove_own_superseded(self) -> None:
        referenced_paths = self._needed()
        for commit_folder, parts in list(self._own.items()):
            if (
                parts & referenced_paths
                or f"{commit_folder.name}/{_MANIFEST}" in referenced_paths
            ):
                for part in parts - referenced_paths:
                    commit_folder.remove(part.removeprefix(commit_folder.name))
                parts &= referenced_paths
            else:
                commit_folder.remove()
                del self._own[commit_folder]

    def _position(self) -> Column:
        """Return the range partitioning value: the first key if it is an integer, otherwise its hash."""
        key = self.keys[0]
        if isinstance(self.schema[key].dataType, IntegralType):
            return coalesce(col(key).cast("bigint"), lit(_MIN_KEY))
        return xxhash64(key)

    def _range_of(self, lower_bounds: Sequence[int]) -> Column:
        """Binary search the sorted ``lower_bounds`` for the largest one at or below a row's partitioning value."""
        if len(lower_bounds) == 1:
            return lit(lower_bounds[0])
        bounds_array = from_json(lit(json.dumps(lower_bounds)), "array<bigint>")

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step) <= self._position(), index + step
            ).otherwise(index)

        steps = lit([2**bit for bit in reversed(range(len(lower_bounds).bit_length()))])
        return bounds_array[aggregate(steps, lit(0), advance)]

    def _write(
        self,
        df: DataFrame,
        commit_folder: files.ManagedFolder,
        name: str,
        lower_bounds: list[int],
    ) -> dict[int, dict[str, int]]:
        """Write one part per non-empty range and return ``{lower bound: {part: size}}``."""
        ranged_df = df.withColumn("_range", self._range_of(lower_bounds))
        write_parquet(
            (
                ranged_df.hint("rebalance", "_range")
                if len(lower_bounds) > 1
                else ranged_df
            ),
            f"{commit_folder.path}/{name}",
            ["_range"],
        )
        sizes = files.get_folder_sizes(
            self.spark, self.folder, f"{commit_folder.name}/{name}/_range=*"
        )
        self._own[commit_folder] |= sizes.keys()
        return {
            int(part.rpartition("=")[2]): {part: size} for part, size in sizes.items()
        }

    def _compact(
        self, ranges: list[_KeyRange], commit_folder: files.ManagedFolder
    ) -> list[_KeyRange]:
        """Split oversized ranges and compact the newest parts of ranges that have too many."""
        sizes = {low: sum(parts.values()) for low, parts, _ in ranges}
        oversized = {
            low
            for low, _, size_when_split in ranges
            if self.keys and sizes[low] > 2 * max(RANGE_BYTES, size_when_split)
        }
        to_compact = {
            low: list(parts) if low in oversized else self._parts_to_fold(parts)
            for low, parts, _ in ranges
        }
        if not any(to_compact.values()):
            return ranges
        lower_bounds = list(sizes)
        if oversized:
            split_counts = {low: sizes[low] // RANGE_BYTES for low in oversized}
            lower_bounds = sorted(
                {
                    *lower_bounds,
                    *self._borders(
                        self._scan(p for low in oversized for p in to_compact[low]),
                        lower_bounds,
                        split_counts,
                    ),
                }
            )
        parts_by_range = [
            {part: parts[part] for part in to_compact[low]} for low, parts, _ in ranges
        ]
        new_parts = self._write(
            self._combine(parts_by_range), commit_folder, "folded", lower_bounds
        )

        new_ranges = {
            low: _KeyRange(
                low, new_parts.get(low, {}), sum(new_parts.get(low, {}).values())
            )
            for low in lower_bounds
        }
        for old in (
            key_range for key_range in ranges if key_range.low not in oversized
        ):
            retained_parts = {
                part: size
                for part, size in old.parts.items()
                if part not in to_compact[old.low]
            }
            new_ranges[old.low] = old._replace(
                parts=retained_parts | new_parts.get(old.low, {})
            )
        return list(new_ranges.values())

    def _parts_to_fold(self, parts: Mapping[str, int]) -> list[str]:
        """Select parts to compact. To limit write amplification, defer a part until newer ones total 25% of its size."""
        candidates = {
            part: size
            for part, size in parts.items()
            if self.keys or size < RANGE_BYTES
        }
        if len(candidates) <= MAX_PARTS:
            return []
        names = list(candidates)
        sizes = list(candidates.values())
        return names[
            next(
                (i for i, size in enumerate(sizes) if size <= 4 * sum(sizes[i + 1 :])),
                -2,
            ) :
        ]

    def _borders(
        self, df: DataFrame, lower_bounds: list[int], split_counts: Mapping[int, int]
    ) -> Iterable[int]:
        """Yield the boundaries that split each range into the number of subranges given in ``split_counts``."""
        max_splits = max(split_counts.values())
        probabilities = from_json(
            lit(json.dumps([i / max_splits for i in range(max_splits)])),
            "array<double>",
        )
        quantiles = percentile_approx(
            self._position(), probabilities, max(10_000, 4 * max_splits)
        )
        for low, boundaries in (
            df.groupBy(self._range_of(lower_bounds)).agg(quantiles).collect()
        ):
            yield from (
                boundaries[i * max_splits // split_counts[low]]
                for i in range(1, split_counts[low])
            )

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("_commit", LongType())])
        if paths := [f"{self.folder}/{part}" for part in parts]:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_local_df(self.spark, [], schema)

    def _combine(
        self,
        parts_by_range: Sequence[Mapping[str, int]],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Merge each range's parts into its current rows. Each range is a mapping of part to size, oldest first."""

        def scan_parts(part_slice: slice) -> DataFrame:
            return self._scan(
                part for parts in parts_by_range for part in list(parts)[part_slice]
            )

        def filter_by_keys(df: DataFrame, use_bloom_filter: bool = False) -> DataFrame:
            if among is None:
                return df
            df = (
                split_by_bloom_filter(df, among, self.keys[0], base_bytes)[0]
                if use_bloom_filter
                else df
            )
            return df.join(among.distinct(), among.columns, "semi")

        # Size the Bloom filter at one bit per stored byte, which gives a dozen or more bits per row.
        base_bytes = sum(next(iter(parts.values()), 0) for parts in parts_by_range)
        max_part_count = max(map(len, parts_by_range), default=0)
        is_large = bool(self.keys) and base_bytes >= MIN_SIFTED_BYTES
        if not self.keys or max_part_count < 2:
            return filter_by_keys(scan_parts(slice(None)), is_large)
        base_df = filter_by_keys(scan_parts(slice(1)), is_large)
        delta_df = filter_by_keys(scan_parts(slice(1, None)))
        upserts_df = (
            first_per_key(delta_df, self.keys, [desc("_commit")])
            if max_part_count > 2
            else delta_df
        )
        candidates_df, *unmatched_dfs = (
            split_by_bloom_filter(base_df, delta_df, self.keys[0], base_bytes)
            if is_large and among is None
            else [base_df]
        )
        unchanged_df = null_safe_join(
            candidates_df, upserts_df.select(*self.keys), self.keys, "anti"
        )
        return union_all([unchanged_df, *unmatched_dfs, upserts_df])
