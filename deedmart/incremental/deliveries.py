"""Shared helpers for incremental merges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, when

from deedmart.bulk import bulk_work
from deedmart.feeds import POSITION_COLUMN, Feed, to_ddl
from deedmart.operators.dedupe import latest_per_key
from deedmart.operators.frames import conform_to_schema
from deedmart.operators.numbering import BlockOffsets, number_rows
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch
from deedmart.warehouse.cleaning import get_invalid_updates

# Identifies the update that a stored row came from. Rows from the initial load have nulls, which sort first.
UPDATE_METADATA_FIELDS = {"fetched_at": "timestamp_ntz", "update_id": "bigint"}


def stamp(struct_name: str | None = None) -> Column:
    """Return the recency sort key of a row, or of the record in the struct column ``struct_name``."""
    return struct(
        *[
            col(f"{struct_name}.{name}" if struct_name else name).alias(name)
            for name in UPDATE_METADATA_FIELDS
        ]
    )


def get_newer_updates(updates: DataFrame, table: CommittedTable) -> DataFrame:
    """Return the latest update per key, if the key is new or the update is newer than the stored row.

    The stored row is attached as the struct column ``stored``. The table must have a single key column.
    """
    (key,) = table.keys
    # Materialize so that Spark has an accurate size estimate for this small DataFrame.
    latest_updates = materialize(latest_per_key(updates, [key]))
    existing_rows = table.read(among=latest_updates.select(key))
    return latest_updates.join(
        existing_rows.select(key, struct("*").alias("stored")), key, "left"
    ).filter(col("stored").isNull() | (stamp() > stamp("stored")))


def initialize_with_surrogate_keys(
    table: CommittedTable,
    records: DataFrame,
    sur_key: str,
    constants: Mapping[str, Column],
) -> None:
    """Load a cleaned full extract with surrogate keys from 0 in feed order. No-op if already initialized."""
    if table.next_commit():
        return
    with bulk_work(table.spark), releasing_scratch():
        staged_records = materialize(records)
        offsets = BlockOffsets(staged_records, POSITION_COLUMN)
        fields = {field.name: field.dataType.simpleString() for field in table.schema}
        initial_rows = conform_to_schema(
            offsets.number(staged_records, sur_key).withColumns(constants), fields
        )
        table.start(initial_rows, staged_records, keys_given=offsets.count)


def commit_with_new_keys(
    table: CommittedTable, changes: DataFrame, sur_key: str, needs_key: Column
) -> None:
    """Commit materialized changes, assigning the next surrogate keys to ``needs_key`` rows in arrival order."""
    next_key = table.notes().get("keys_given", 0)
    unkeyed_rows = changes.filter(needs_key)
    offsets = BlockOffsets(unkeyed_rows, "update_id")
    rows = changes.filter(~needs_key).unionByName(
        offsets.number(unkeyed_rows, sur_key, start=next_key)
    )
    table.commit(rows, table.next_commit(), keys_given=next_key + offsets.count)


def commit_with_gapless_keys(
    table: CommittedTable, changes: DataFrame, sur_key: str, should_have_key: Column
) -> None:
    """Commit materialized changes, keeping the surrogate keys of ``should_have_key`` rows contiguous from 0.

    Freed keys are reused for rows that need one. Remaining gaps are filled by rekeying the rows with the highest keys.
    """
    key = col(sur_key)
    is_freed = ~should_have_key & key.isNotNull()
    needs_key = should_have_key & key.isNull()
    freed_count, needed_count = changes.agg(
        count_if(is_freed), count_if(needs_key)
    ).first()
    old_key_count = table.notes().get("keys_given", 0)
    new_key_count = old_key_count + needed_count - freed_count
    free_keys = (
        changes.filter(is_freed & (key < new_key_count))
        .select(sur_key)
        .union(table.spark.range(old_key_count, new_key_count))
    )
    if new_key_count < old_key_count:
        changes = changes.unionByName(
            materialize(
                table.read()
                .filter(key >= new_key_count)
                .join(changes, table.keys, "anti")
            )
        )

    needs_rekey = should_have_key & (key.isNull() | (key >= new_key_count))
    rows_to_rekey = number_rows(
        changes.filter(needs_rekey).drop(sur_key), "update_id", "turn"
    )
    rekeyed_rows = rows_to_rekey.join(
        number_rows(free_keys, sur_key, "turn"), "turn"
    ).drop("turn")
    remaining_rows = changes.filter(~needs_rekey).withColumn(
        sur_key, when(should_have_key, key)
    )
    table.commit(
        remaining_rows.unionByName(rekeyed_rows),
        table.next_commit(),
        keys_given=new_key_count,
    )


def commit_new_updates(
    table: CommittedTable, updates: DataFrame, commit_number: int
) -> DataFrame:
    """Commit and return the distinct updates that are not yet in a table keyed by ``update_id``.

    Rows are partially deduplicated before the shuffle, so a heavily duplicated update cannot overload one task.
    """
    existing_rows = table.read(among=updates.select("update_id"))
    table.commit(
        updates.select(*table.schema.names)
        .distinct()
        .join(existing_rows, "update_id", "anti"),
        commit_number,
    )
    return table.read_commit(commit_number)


def get_quarantine_table(lake: Lake, feed: Feed) -> CommittedTable:
    """Return the quarantine table for a feed's invalid updates."""
    schema = to_ddl({**feed.update_fields, "reason": "string"})
    return CommittedTable(
        lake.spark, lake.path("quarantine", feed.updates_table), schema, ["update_id"]
    )


def quarantine_invalid(lake: Lake, feed: Feed, updates: DataFrame) -> None:
    """Quarantine each invalid update exactly once, even if it is merged repeatedly."""
    quarantine_table = get_quarantine_table(lake, feed)
    commit_new_updates(
        quarantine_table,
        get_invalid_updates(updates, feed),
        quarantine_table.next_commit(),
    )
