"""Test the storage footprint, shuffle usage and per-task data volume of large jobs."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest

from deedmart.bulk import bulk_work
from deedmart.feeds import SALES
from deedmart.incremental.deliveries import initialize_with_surrogate_keys
from deedmart.operators.sieve import split_by_bloom_filter
from deedmart.plans.flows import published_sales_report
from deedmart.plans.ingest import pull_feeds
from deedmart.plans.load import elt_full_refresh
from deedmart.quality.gate import fact_quality_gate
from deedmart.quality.integrity import orphan_references
from deedmart.quality.profiles import column_completeness
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.sources.paged import StoredEndpoint
from deedmart.storage.commits import CommittedTable
from tests.comparing import assert_same_rows
from tests.extracts import make_sale, write_extract
from tests.scaling import with_settings


@pytest.fixture(scope="module")
def many_sales(tmp_path_factory: pytest.TempPathFactory) -> str:
    sales = [make_sale(n, n, property_key=n) for n in range(20_000)]
    return write_extract(tmp_path_factory.mktemp("many"), sales_history=sales)


@pytest.fixture
def widest_stage(spark, monkeypatch, tmp_path):
    """Target 4 kB per task and yield a function returning the max task count of the test's shuffle-read stages."""
    monkeypatch.setattr("deedmart.bulk.TASK_BYTES", 4_000)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids_per_job = [
            tracker.getJobInfo(job_id).stageIds
            for job_id in tracker.getJobIdsForGroup(str(tmp_path))
        ]
        return max(
            tracker.getStageInfo(max(stage_ids)).numTasks
            for stage_ids in stage_ids_per_job
            if len(stage_ids) > 1
        )

    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def list_shuffle_files(spark) -> set[str]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for local_dir in local_dirs
        for *_, filenames in os.walk(local_dir)
        for name in filenames
        if name.endswith(".data")
    }


def get_compression_codecs(directory: Path) -> set[str]:
    return {part_file.suffixes[-2] for part_file in directory.rglob("part-*.parquet")}


def test_bulk_work_restores_session_settings(spark):
    original_settings = spark.conf.getAll
    first_context = bulk_work(spark)
    second_context = bulk_work(spark)
    first_context.__enter__()
    with pytest.raises(KeyError), second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll != original_settings
        raise KeyError
    assert spark.conf.getAll == original_settings


def test_landing_and_working_zones_store_compressed_json(
    spark, lake, tmp_path, many_sales
):
    lake.landing.write(SALES, PULL_DATE, Extract(spark, many_sales).feed(SALES))
    lake.landing.copy_to(lake.working, SALES, PULL_DATE)
    for zone in ("Landing_Zone", "Working_Zone"):
        compressed = b"".join(
            part_file.read_bytes()
            for part_file in tmp_path.glob(f"lake/{zone}/sales/*/part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert (
            decompressed.count(b"\n") == 20_000
            and len(compressed) < len(decompressed) / 8
        )


def test_zone_file_with_truncated_gzip_trailer_is_restored(
    spark, lake, tmp_path, many_sales
):
    lake.landing.write(SALES, PULL_DATE, Extract(spark, many_sales).feed(SALES))
    partition_dir = tmp_path / f"lake/Working_Zone/sales/process_date={PULL_DATE}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "_COMPLETE").touch()
    # Simulate copies that contain every line but have a truncated gzip trailer.
    for part_file in tmp_path.glob("lake/Landing_Zone/sales/*/part-*"):
        (partition_dir / part_file.name).write_bytes(part_file.read_bytes()[:-4])
    assert lake.working.restore_from(lake.landing, SALES, PULL_DATE)
    assert lake.working.read(SALES, PULL_DATE).count() == 20_000


def test_pull_cleans_up_shuffle_files_before_writing_zones(
    spark, lake, many_sales, monkeypatch
):
    existing_files = list_shuffle_files(spark)
    leftover_files = []
    monkeypatch.setattr("deedmart.plans.ingest.FEEDS", [SALES])
    monkeypatch.setattr(
        "deedmart.storage.zones.Zone.write",
        lambda *_: leftover_files.append(list_shuffle_files(spark) - existing_files),
    )
    monkeypatch.setattr("deedmart.storage.zones.Zone.copy_to", lambda *_: None)
    pull_feeds(
        lake,
        lambda feed: StoredEndpoint(Extract(spark, many_sales).feed(feed), feed),
        PULL_DATE,
    )
    assert leftover_files == [set()]


def test_publish_compresses_all_layers_and_report_with_zstd(
    spark, tmp_path, many_sales
):
    report_df = published_sales_report(spark, many_sales, str(tmp_path))
    assert sum(row.sale_count for row in report_df.collect()) == 20_000
    for layer in ("staging", "warehouse", "analytics", "reports"):
        assert get_compression_codecs(tmp_path / layer) == {".zstd"}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df, keys_df = (
        spark.range(0, 10_000, step).selectExpr("nullif(id, 0) as k")
        for step in (1, 100)
    )
    candidate_keys, unmatched_keys = (
        [k for (k,) in split_df.collect()]
        for split_df in split_by_bloom_filter(
            df, keys_df.selectExpr("int(k) k"), "k", 10_000
        )
    )
    assert {None, *range(100, 10_000, 100)} <= set(candidate_keys) and len(
        candidate_keys
    ) < 300
    assert (
        len(candidate_keys) + len(unmatched_keys)
        == len({*candidate_keys, *unmatched_keys})
        == 10_000
    )


def test_bloom_filtered_read_returns_latest_row_per_key(spark, lake, monkeypatch):
    monkeypatch.setattr("deedmart.storage.commits.MIN_SIFTED_BYTES", 0)
    table, expected = (
        CommittedTable(spark, lake.path("t"), "k bigint, v int", ["k"]),
        {},
    )
    for version, step in enumerate((2, 7, 30)):
        table.commit(
            spark.range(0, 900, step).selectExpr(
                "nullif(id, 0) as k", f"{version} as v"
            ),
            version,
        )
        expected |= {key or None: version for key in range(0, 900, step)}
        assert_same_rows(table.read().collect(), expected.items())
        subset_df = table.read(among=spark.range(50).selectExpr("int(id) as k"))
        assert_same_rows(
            subset_df.collect(),
            [(key, value) for key, value in expected.items() if key and key < 50],
        )


def test_full_refresh_compresses_zone_and_tables(spark, tmp_path, many_sales):
    report_df = elt_full_refresh(spark, many_sales, str(tmp_path))
    assert report_df.filter("table_name = 'fact_sales'").first().row_count == 20_000
    assert get_compression_codecs(tmp_path / "staging") == {".zstd"}
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))
        < 40 * 20_000
    )


def test_orphan_count_parallelism_scales_with_table_size(
    spark, many_sales, widest_stage
):
    orphan_counts = {
        row.relationship: row.orphan_values
        for row in orphan_references(spark, many_sales).collect()
    }
    assert orphan_counts["sale_property"] == 20_000
    assert widest_stage() > 30


def test_distinct_count_parallelism_scales_with_table_size(
    spark, many_sales, widest_stage
):
    distinct_counts = {
        row.column_name: row.distinct_count
        for row in column_completeness(spark, many_sales).collect()
    }
    assert distinct_counts["sales_history_key"] == 20_000
    assert widest_stage() > 30


def test_large_initial_load_is_written_once_into_range_partitions(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("deedmart.storage.commits.RANGE_BYTES", 60_000)
    table = CommittedTable(
        spark, lake.path("t"), "k bigint, v string, number bigint", ["k"]
    )
    initialize_with_surrogate_keys(
        table,
        spark.range(20_000).selectExpr("id feed_pos", "-id k", "md5(string(id)) v"),
        "number",
        {},
    )
    assert table.read().filter("number = -k").count() == 20_000
    assert len(list(tmp_path.glob("lake/t/*/*/_range=*"))) > 4
    assert len(list(tmp_path.rglob("part-*"))) == len(table.read().inputFiles())


def test_quality_gate_parallelism_scales_with_fact_table_size(
    spark, many_sales, widest_stage
):
    assert [
        (row.failures, row.gate_open)
        for row in fact_quality_gate(spark, many_sales).collect()
    ] == [(0, True)] * 3
    assert widest_stage() > 30
