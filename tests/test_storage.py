"""Tests for databases, committed tables, data lake zones, CSV I/O and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from deedmart.feeds import CLASSES, to_ddl
from deedmart.session import create_local_df, run_concurrently
from deedmart.sources.csv_files import read_csv, write_csv
from deedmart.storage import commits, files
from deedmart.storage.commits import CommittedTable
from deedmart.storage.database import TableOwnershipError, MissingTableError
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch, shared_folder
from deedmart.storage.zones import COMPLETE, IncompletePullError
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import EDGE_CASE_TEXT

JOB_FAILURE = (PySparkException, Py4JJavaError)
KEY_VALUE_SCHEMA = "k int, v string"


def test_replace_overwrites_rows_and_schema(spark, lake):
    lake.staging.replace("t", create_local_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    stored_df = lake.staging.replace(
        "t", create_local_df(spark, [(2.5,)], "other double")
    )
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        [("other", "double")],
        [(2.5,)],
    )


def test_failed_write_leaves_all_tables_unchanged(spark, lake):
    lake.analytics.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(JOB_FAILURE):
        lake.analytics.replace_all(
            {
                "a": spark.range(5),
                "b": spark.range(5).filter("raise_error('disk full') is null"),
            }
        )
    reopened_db = Lake(spark, lake.root, prefix="after_the_failure").analytics
    for database in (lake.analytics, reopened_db):
        assert [database.read(table).count() for table in "ab"] == [1, 2]


def test_table_can_be_replaced_from_itself_using_at_most_two_directories(spark, lake):
    lake.staging.replace("t", spark.range(1))
    for _ in range(3):
        lake.staging.replace("t", lake.staging.read("t").selectExpr("id + 1 as id"))
    assert (
        collect_sorted_rows(spark.read.parquet(lake.staging.locations()["t"]))
        == collect_sorted_rows(lake.staging.read("t"))
        == [(3,)]
    )
    assert files.find_paths(spark, lake.path("staging", "t"), "*") == ["a", "b"]


def test_truncate_all_preserves_schemas_and_other_databases(spark, lake):
    df = create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    for database, table in (
        (lake.staging, "a"),
        (lake.staging, "b"),
        (lake.warehouse, "a"),
    ):
        database.replace(table, df)
    lake.staging.truncate_all()
    assert lake.staging.tables() == ["a", "b"]
    assert all(
        lake.staging.read(t).dtypes == df.dtypes and lake.staging.read(t).isEmpty()
        for t in "ab"
    )
    assert lake.warehouse.read("a").count() == 1


def test_empty_catalog_discovers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "it's a lake")
    Lake(spark, root).staging.replace(
        "t", create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    )
    reopened_db = Lake(spark, root, prefix="unknown_to_the_catalog").staging
    assert collect_sorted_rows(reopened_db.read("t")) == [(1, "a")]
    assert collect_sorted_rows(
        reopened_db.replace("t", create_local_df(spark, [(2, "b")], KEY_VALUE_SCHEMA))
    ) == [(2, "b")]


def test_reopened_database_sees_writes_from_another_catalog(spark, lake):
    lake.staging.replace("t", spark.range(1))
    other_db = Lake(spark, lake.root, prefix="another_session").staging
    for row_count in (2, 3):
        other_db.replace("t", spark.range(row_count))
    assert Lake(spark, lake.root).staging.read("t").count() == 3


def test_truncate_all_rejects_unowned_table(spark, lake):
    spark.range(2).write.saveAsTable(f"{lake.staging.name}.theirs")
    with pytest.raises(TableOwnershipError, match="theirs"):
        lake.staging.truncate_all()
    assert lake.staging.read("theirs").count() == 2


def test_rejects_missing_tables_and_path_like_names(spark, lake):
    with pytest.raises(MissingTableError, match="absent"):
        lake.staging.require(["absent"])
    with pytest.raises(ValueError, match="plain"):
        lake.staging.replace("../elsewhere", spark.range(1))


def test_commits_upsert_by_key_and_compaction_preserves_snapshots(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_PARTS", 3)
    monkeypatch.setattr(commits, "KEPT_STATES", 7)
    table = CommittedTable(spark, lake.path("t"), KEY_VALUE_SCHEMA, ["k"])
    batches = [
        {1: "a", 2: "a", None: "a"},
        {2: "b"},
        {None: "c", 2: None},
        {3: "d"},
        {},
        {1: "e"},
    ]
    expected_snapshots = [{}]
    for commit_number, changes in enumerate(batches):
        table.commit(
            create_local_df(spark, changes.items(), KEY_VALUE_SCHEMA), commit_number
        )
        expected_snapshots.append(expected_snapshots[-1] | changes)
    for commit_number, snapshot in enumerate(expected_snapshots):
        assert_same_rows(
            collect_sorted_rows(table.read(before=commit_number)), snapshot.items()
        )
        filtered_df = table.read(
            before=commit_number,
            among=create_local_df(spark, [(2,), (2,), (3,)], "k int"),
        )
        assert_same_rows(
            collect_sorted_rows(filtered_df),
            [(key, value) for key, value in snapshot.items() if key in (2, 3)],
        )
    assert not any("/000000000000-" in path for path in table.read().inputFiles())


def test_small_commits_affect_only_their_key_range_and_keep_file_count_bounded(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "RANGE_BYTES", 60_000)
    table = CommittedTable(spark, lake.path("t"), KEY_VALUE_SCHEMA, ["k"])
    table.commit(
        spark.range(20_000).selectExpr("int(id) as k", "md5(string(id)) as v"), 0
    )
    initial_files = set(table.read().inputFiles())
    lookup_keys_df = create_local_df(spark, [(1,), (2,)], "k int")
    assert len(initial_files) >= 8

    for commit_number in range(1, 41):
        table.commit(
            create_local_df(
                spark, [(commit_number % 3, str(commit_number))], KEY_VALUE_SCHEMA
            ),
            commit_number,
            last=commit_number,
        )
    assert initial_files <= set(table.read().inputFiles())
    assert len(initial_files & set(table.read(among=lookup_keys_df).inputFiles())) == 1
    assert collect_sorted_rows(table.read(among=lookup_keys_df)) == [
        (1, "40"),
        (2, "38"),
    ]
    assert collect_sorted_rows(table.read(before=40, among=lookup_keys_df)) == [
        (1, "37"),
        (2, "38"),
    ]
    assert (table.read().count(), table.notes(), table.unused_folders()) == (
        20_000,
        {"last": 40},
        [],
    )
    assert (
        len(list((tmp_path / "lake" / "t").iterdir()))
        <= commits.MAX_PARTS + commits.KEPT_STATES
    )
    with pytest.raises(LookupError):
        table.read(before=39)


def test_superseded_files_from_previous_writer_are_listed_but_not_deleted(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_PARTS", 1)
    for commit_number in range(3):
        table = CommittedTable(spark, lake.path("t"), KEY_VALUE_SCHEMA)
        table.commit(
            create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), commit_number
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")] * 3
    (unused_dir,) = table.unused_folders()
    assert "/000000000000-" in unused_dir and files.exists(spark, unused_dir)


def test_commit_is_atomic_and_idempotent(spark, lake, monkeypatch):
    table = CommittedTable(spark, lake.path("t"), KEY_VALUE_SCHEMA)
    table.commit(create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), 0)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", raise_interrupted)
        table.commit(create_local_df(spark, [(2, "half done")], KEY_VALUE_SCHEMA), 1)
    assert (table.next_commit(), collect_sorted_rows(table.read())) == (1, [(1, "a")])

    for value in ("b", "again"):
        table.commit(create_local_df(spark, [(2, value)], KEY_VALUE_SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_zones_preserve_text_and_rerun_overwrites_only_its_date_partition(spark, lake):
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)
    records = [(index, index, text, text) for index, text in enumerate(EDGE_CASE_TEXT)]
    for pull_date, rows in (
        (first_date, records),
        (second_date, records),
        (second_date, records[:1]),
    ):
        lake.landing.write(
            CLASSES,
            pull_date,
            create_local_df(spark, rows, to_ddl(CLASSES.record_fields)),
        )
        lake.landing.copy_to(lake.working, CLASSES, pull_date)
    for zone in (lake.landing, lake.working):
        assert collect_sorted_rows(zone.read(CLASSES, first_date)) == records
        assert collect_sorted_rows(zone.read(CLASSES, second_date)) == records[:1]


def test_zone_read_fails_on_corrupt_file(lake):
    partition_dir = Path(
        lake.working.path(CLASSES, date(2025, 1, 1)).removeprefix("file:")
    )
    partition_dir.mkdir(parents=True)
    # Synthetic test data: a truncated JSON record.
    (partition_dir / "part-0.json").write_text('{"feedPos": 1, "propertyClassTypeKey"')
    (partition_dir / COMPLETE).touch()
    with pytest.raises(JOB_FAILURE):
        lake.working.read(CLASSES, date(2025, 1, 1)).collect()


def test_incomplete_pull_is_not_treated_as_empty_feed(spark, lake):
    pull_date = date(2025, 1, 1)
    failing_df = (
        spark.range(1)
        .selectExpr("id", "id", "string(raise_error('lost'))", "''")
        .toDF(*CLASSES.record_fields)
    )
    with pytest.raises(JOB_FAILURE):
        lake.landing.write(CLASSES, pull_date, failing_df)
    with pytest.raises(IncompletePullError):
        lake.landing.read(CLASSES, pull_date)
    with pytest.raises(IncompletePullError):
        lake.landing.copy_to(lake.working, CLASSES, pull_date)


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("kept")
    for target in (tmp_path, tmp_path / "prices.csv"):
        with pytest.raises(FileExistsError, match="prices.csv"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "prices.csv").read_text() == "kept"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXT,
        "\r",
        "\n",
        "ends in return\r",
        "nul\0inside",
        "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = create_local_df(spark, rows, "first string, number int, last string")
    write_csv(df.withColumn("first", lit("earlier export")), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "out"), df.schema)), rows
    )


def test_write_csv_doubles_quotes_and_leaves_nulls_unquoted(spark, tmp_path):
    row = ('a,b"c', None, "", "back\\slash", " x ", "a\rb")
    write_csv(
        create_local_df(spark, [row], to_ddl(dict.fromkeys("abcdef", "string"))),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        part_file.read_bytes() == b'a,b,c,d,e,f\n"a,b""c",,"",back\\slash, x ,"a\rb"\n'
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_releasing_scratch_deletes_only_directories_created_in_its_scope(spark):
    outer_df = materialize(spark.range(1))
    with releasing_scratch():
        scoped_files = run_concurrently(
            spark, [lambda: materialize(spark.range(1)).inputFiles()[0]]
        )
    assert not files.exists(spark, scoped_files[0]) and outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
