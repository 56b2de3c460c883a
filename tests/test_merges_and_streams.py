"""Tests that persisted results don't depend on how updates are batched, ordered, replayed or interrupted."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from deedmart.feeds import INTERIORS, PARCEL_COLUMN, PROPERTIES, SALES
from deedmart.incremental.deliveries import get_quarantine_table
from deedmart.incremental.history import (
    dwellings_history_merge,
    get_interior_history,
    property_history_merge,
)
from deedmart.incremental.sales import dim_sales_type_extend, fact_sales_upsert
from deedmart.incremental.star import star_incremental_publish
from deedmart.incremental.totals import RunningTotals, monthly_totals_restate
from deedmart.jobs import get_job_sql
from deedmart.operators.frames import conform_to_schema
from deedmart.session import create_local_df
from deedmart.sources.extract import RESPONSE_SCHEMA, Extract
from deedmart.storage import files
from deedmart.storage.parquet import write_parquet
from deedmart.storage.scratch import shared_folder
from deedmart.streaming.matches import stream_sale_interior_match
from deedmart.streaming.pages import LandedPages, stream_pages_to_zone
from deedmart.streaming.runtime import stream_updates
from deedmart.streaming.sales import (
    CurrentSales,
    stream_intake_quality,
    stream_sales_append,
    stream_sales_upsert,
    stream_zip_totals,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql, select
from tests.extracts import add_rows, make_edge_case_tables, make_sale, write_extract
from tests.scaling import with_settings

INCREMENTAL_TABLES = (
    SALES.updates_table,
    PROPERTIES.updates_table,
    INTERIORS.updates_table,
    "feed_pages",
)


def iter_incremental_extracts(extract_dir: Path, num_batches: int = 3):
    """Yield the edge-case extract's path after appending each batch of updates, latest batch first."""
    tables = make_edge_case_tables()
    data_dir = write_extract(
        extract_dir,
        **{
            name: rows
            for name, rows in tables.items()
            if name not in INCREMENTAL_TABLES
        },
    )
    for batch in reversed(range(num_batches)):
        for name in INCREMENTAL_TABLES:
            rows = tables[name]
            add_rows(
                extract_dir,
                name,
                rows[
                    batch
                    * len(rows)
                    // num_batches : (batch + 1)
                    * len(rows)
                    // num_batches
                ],
            )
        yield data_dir


@pytest.mark.parametrize(
    ("job", "feed", "sur_key"),
    [
        (dwellings_history_merge, INTERIORS, "dwellings_interior_sur_key"),
        (property_history_merge, PROPERTIES, "property_sur_key"),
        (fact_sales_upsert, SALES, "sales_history_sur_key"),
    ],
)
def test_incremental_merge_matches_full_merge_and_preserves_surrogate_keys(
    spark, lake, tmp_path, job, feed, sur_key
):
    natural_key = [feed.key] if feed is SALES else [feed.key, "effective_date"]
    # Surrogate keys of later interior versions may be reassigned to fill a gap in the sequence.
    stable_key_filter = "effective_date = '2025-01-01'" if feed is INTERIORS else "true"
    key_assignments = set()
    for data_dir in iter_incremental_extracts(tmp_path / "extract"):
        merged_df = job(spark, data_dir, lake.root)
        key_assignments |= set(
            collect_sorted_rows(
                merged_df.filter(stable_key_filter).select(sur_key, *natural_key)
            )
        )
        surrogate_keys = [
            key for (key,) in collect_sorted_rows(merged_df.select(sur_key))
        ]
        assert feed is PROPERTIES or surrogate_keys == list(range(len(surrogate_keys)))
    assert (
        len({row[0] for row in key_assignments})
        == len({row[1:] for row in key_assignments})
        == len(key_assignments)
    )

    expected = run_sql(get_job_sql(job), data_dir).drop_columns(sur_key)
    assert collect_sorted_rows(merged_df.drop(sur_key)) == collect_sorted_rows(expected)

    quarantined_ids = collect_sorted_rows(
        get_quarantine_table(lake, feed).read().select("update_id")
    )
    assert quarantined_ids and len(set(quarantined_ids)) == len(quarantined_ids)
    assert collect_sorted_rows(job(spark, data_dir, lake.root)) == collect_sorted_rows(
        merged_df
    )
    assert (
        collect_sorted_rows(get_quarantine_table(lake, feed).read().select("update_id"))
        == quarantined_ids
    )


def test_upsert_marks_reverted_sale_unchanged_and_corrected_new_sale_inserted(
    spark, lake, tmp_path
):
    data_dir = write_extract(tmp_path / "extract", sales_history=[make_sale(0, 1)])
    initial_scratch_paths = files.find_paths(spark, shared_folder(spark), "*/*")
    for day, amount in ((3, 200), (5, 100)):
        overrides = {"fetched_at": datetime(2025, 1, day), "sale_amt": Decimal(amount)}
        updates = [
            make_sale(0, key, update_id=10 * day + key, **overrides) for key in (1, 2)
        ]
        add_rows(Path(data_dir), SALES.updates_table, updates)
        merged_df = fact_sales_upsert(spark, data_dir, lake.root).select(
            SALES.key, "merge_action", "etl_date"
        )
    assert collect_sorted_rows(merged_df) == [
        (1, "unchanged", date(2025, 1, 1)),
        (2, "inserted", date(2025, 1, 5)),
    ]
    assert files.find_paths(spark, shared_folder(spark), "*/*") == initial_scratch_paths


def test_highest_interior_key_is_reassigned_to_fill_gap_from_removed_version(
    spark, lake
):
    def merge_updates(*records: tuple[int, int, int, int]) -> None:
        rows = [
            (update_id, datetime(2025, 1, day), key, "7", bedrooms)
            for update_id, day, key, bedrooms in records
        ]
        schema = f"update_id bigint, fetched_at timestamp_ntz, {INTERIORS.key} bigint, {PARCEL_COLUMN} string, bedroom_cnt int"
        history.merge(
            conform_to_schema(
                create_local_df(spark, rows, schema), INTERIORS.update_fields
            )
        )

    history = get_interior_history(lake)
    merge_updates((1, 2, 10, 1), (2, 3, 10, 2), (3, 4, 20, 5))
    merge_updates((4, 3, 10, 1))
    versions_df = history.read().select(
        INTERIORS.key, "bedroom_cnt", "dwellings_interior_sur_key"
    )
    assert collect_sorted_rows(versions_df) == [(10, 1, 0), (20, 5, 1)]


def test_late_arriving_property_is_linked_to_sale_in_published_star_schema(
    spark, lake, tmp_path
):
    def make_metadata(update_id: int, day: int) -> dict:
        return {"update_id": update_id, "fetched_at": datetime(2025, 1, day)}

    interior = {INTERIORS.key: 1, PARCEL_COLUMN: "7"}
    data_dir = write_extract(
        tmp_path / "extract",
        sales_history=[make_sale(0, 1), make_sale(1, 2), make_sale(2, None)],
        dwelling_interiors=[interior | {"feed_pos": 0, "bedroom_cnt": 1}],
        interior_updates=[interior | make_metadata(1, 2) | {"bedroom_cnt": 3}],
        sales_updates=[
            make_sale(0, 2, sale_amt=Decimal(-1), **make_metadata(1, 4)),
            make_sale(
                0, 3, sale_date="2025-01-08", sales_type_code="N", **make_metadata(2, 9)
            ),
        ],
    )
    assert (
        collect_sorted_rows(
            star_incremental_publish(spark, data_dir, lake.root).select(
                "property_sur_key"
            )
        )
        == [(None,)] * 2
    )

    versions = [
        {
            "property_key": 1,
            PARCEL_COLUMN: "7",
            "property_zip_code": f"z{n}",
            **make_metadata(n, n),
        }
        for n in (5, 8, 9)
    ]
    add_rows(Path(data_dir), PROPERTIES.updates_table, versions)
    assert collect_sorted_rows(
        star_incremental_publish(spark, data_dir, lake.root)
    ) == [
        (1, 1, 7, 100, date(2025, 1, 1), 1, None, 0, date(2025, 1, 5), "z5", 3),
        (3, 1, 7, 100, date(2025, 1, 9), 2, None, 1, date(2025, 1, 8), "z8", 3),
    ]
    assert collect_sorted_rows(
        lake.quarantined("withheld_sales").select(SALES.key)
    ) == [(None,), (2,)]


def test_dim_sales_type_extend_is_idempotent(spark, lake, small_dir):
    dim_sales_type_extend(spark, small_dir, lake.root)
    assert_matches_sql(
        dim_sales_type_extend,
        dim_sales_type_extend(spark, small_dir, lake.root),
        small_dir,
    )


def test_incremental_restatement_matches_full_recompute(spark, lake, tmp_path):
    for data_dir in iter_incremental_extracts(tmp_path / "extract"):
        totals_df = monthly_totals_restate(spark, data_dir, lake.root)
    assert_matches_sql(monthly_totals_restate, totals_df, data_dir)


def test_running_totals_recover_from_failure_between_commits(spark, lake, monkeypatch):
    def make_update_df(update_id, month, amount):
        schema = "sales_history_key bigint, update_id bigint, fetched_at timestamp_ntz, month date, sale_amt int"
        return create_local_df(
            spark,
            [(1, update_id, datetime(2025, 1, 2), date(2020, month, 1), amount)],
            schema,
        )

    def simulate_failure(*args):
        raise InterruptedError

    totals = RunningTotals(lake, "totals", {"month": "date"})
    totals.apply(make_update_df(1, 1, 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningTotals, "_move_totals", simulate_failure)
        totals.apply(make_update_df(3, 3, 30))
    assert collect_sorted_rows(totals.read()) == [(date(2020, 1, 1), 1, 10)]
    totals.apply(make_update_df(2, 2, 20))
    assert collect_sorted_rows(totals.read()) == [(date(2020, 3, 1), 1, 30)]


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (stream_sales_append, "sales_change_log"),
        (stream_sales_upsert, "current_sales"),
        (stream_pages_to_zone, "pages"),
        (stream_intake_quality, None),
        (stream_zip_totals, None),
        (stream_sale_interior_match, None),
    ],
)
def test_streams_resume_without_data_loss_or_duplicates(
    spark, lake, tmp_path, job, quarantine
):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, data_dir in enumerate(
            iter_incremental_extracts(tmp_path / "extract")
        ):
            result_df = job(spark, data_dir, lake.root)
            # Simulate a failure between the sink write and the checkpoint commit, so the restart replays the batch.
            commit_files = list(
                tmp_path.glob(f"lake/checkpoints/*/commits/*{batch_id}*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    assert_matches_sql(job, result_df, data_dir)

    if quarantine == "pages":
        failed_ids = select(
            "SELECT response_id FROM responses WHERE record_count IS NULL", data_dir
        )
        assert (
            collect_sorted_rows(lake.quarantined(quarantine).select("response_id"))
            == failed_ids
        )
        landed_df = spark.read.parquet(lake.path("Landing_Zone", "pages")).select(
            "response_id", "body"
        )
        assert collect_sorted_rows(landed_df) == select(
            "SELECT response_id, body FROM counted_pages", data_dir
        )
    elif quarantine:
        invalid_ids = select(
            "SELECT update_id FROM sales_updates ANTI JOIN sale_deliveries USING (update_id)",
            data_dir,
        )
        assert (
            collect_sorted_rows(lake.quarantined(quarantine).select("update_id"))
            == invalid_ids
        )


def test_failure_while_removing_superseded_page_preserves_other_pages(
    spark, lake, monkeypatch
):
    def make_responses_df(*pages: tuple[int, int]):
        rows = [
            (response_id, 1, datetime(2025, 1, 1), "/Property", skip, 10, 200, "[]")
            for response_id, skip in pages
        ]
        return create_local_df(spark, rows, RESPONSE_SCHEMA)

    def fail_partition_rewrite(df, path, *partition_by):
        write_parquet(df.limit(0) if "feed=" in path else df, path, *partition_by)
        if "feed=" in path:
            raise InterruptedError

    LandedPages(lake)._land(make_responses_df((9, 0), (10, 10)), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("deedmart.streaming.pages.write_parquet", fail_partition_rewrite)
        LandedPages(lake)._land(make_responses_df((1, 0)), 1)
    LandedPages(lake)._land(make_responses_df((1, 0)), 1)
    assert collect_sorted_rows(
        spark.read.parquet(LandedPages(lake).folder).select("response_id")
    ) == [(1,), (10,)]


def test_running_stream_ingests_new_files_and_keeps_latest_update(
    spark, lake, tmp_path
):
    def publish_update(update_id: int, day: int) -> None:
        staging_dir = tmp_path / f"draft-{update_id}"
        add_rows(
            staging_dir,
            SALES.updates_table,
            [make_sale(0, 1, update_id=update_id, fetched_at=datetime(2025, 1, day))]
            * 50,
        )
        (file,) = staging_dir.glob("*/*.parquet")
        file.rename(
            Path(extract.path(SALES.updates_table), f"delivery-{update_id}.parquet")
        )

    extract = Extract(spark, write_extract(tmp_path / "extract"))
    sales = CurrentSales(lake)
    queries = sales.follow(stream_updates(extract, SALES), every="100 milliseconds")
    try:
        for update_id, day in ((1, 9), (2, 3)):
            publish_update(update_id, day)
            # The first call may return based on a directory listing that started before the file arrived.
            queries[0].processAllAvailable()
            queries[0].processAllAvailable()
            assert collect_sorted_rows(
                sales.read().select("update_id", "update_count")
            ) == [(1, update_id)]
    finally:
        for query in queries:
            query.stop()
