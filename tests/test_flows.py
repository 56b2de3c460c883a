"""Test the state of the lake after load, publish, backfill and recovery flows, including interrupted runs."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from deedmart.archive.upkeep import zone_recover_working
from deedmart.cli import main
from deedmart.feeds import SALES
from deedmart.plans import backfill
from deedmart.plans.conform import dim_property_conformed
from deedmart.plans.load import elt_full_refresh
from deedmart.plans.publish import (
    Publication,
    publish_flow,
    publish_flow_resume,
    refresh_models,
)
from deedmart.plans.tables import fact_sales
from deedmart.quality.gate import (
    ColumnTest,
    QualityGateError,
    enforce_gate,
    build_gate_report,
)
from deedmart.quality.profiles import drop_empty_columns
from deedmart.session import create_local_df
from deedmart.sources.extract import OBJECT_SCHEMA, PULL_DATE
from deedmart.storage.database import Database, MissingTableError
from deedmart.storage.zones import IncompletePullError
from deedmart.warehouse.declared import DIM_PROPERTY, STAR_TABLES
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.extracts import make_sale, write_extract

INVALID_SALES = [
    make_sale(0, 1),
    make_sale(1, None),
    make_sale(2, 2, sale_amt=Decimal(-1)),
    make_sale(3, 3, sale_amt=None),
]


def test_fact_sales_matches_expected_rows(spark, lake, tmp_path):
    sales = [
        make_sale(50, 1, sale_amt=Decimal(20)),
        make_sale(40, 1, sale_amt=Decimal(10), sale_date="1999-03-01T23:00:00-05:00"),
        make_sale(30, 1, sale_date="unknown"),
        make_sale(10, 2, real_estate_property_code="N/A"),
        make_sale(20, 2),
        make_sale(
            5, 3, sales_type_code=None, sales_type_dsc=None, sale_date="2199-01-01"
        ),
    ]
    calendar = [{"sale_date_key": "19,990,301", "sale_date": "1999-03-01"}]
    fact_df = fact_sales(
        spark,
        write_extract(tmp_path, sales_history=sales, sale_calendar=calendar),
        lake.root,
    )

    assert collect_sorted_rows(fact_df) == [
        (PULL_DATE, 0, 3, 7, 1, 1, None, 100),
        (PULL_DATE, 1, 1, 7, 1, 2, 19990301, 10),
    ]
    expected_sales_types = [
        ("M", "Open market", 2),
        ("Not Applicable", "Not Applicable", 1),
    ]
    assert (
        collect_sorted_rows(lake.staging.read("dim_sales_type")) == expected_sales_types
    )
    assert collect_sorted_rows(
        lake.quarantined("sales").select("feed_pos", "real_estate_property_code")
    ) == [(10, "N/A")]


def test_interrupted_load_clears_fact_table_and_rerun_leaves_no_stale_rows(
    spark, lake, tmp_path, awkward_dir, monkeypatch
):
    elt_full_refresh(spark, awkward_dir, lake.root)
    new_extract_dir = write_extract(tmp_path, sales_history=INVALID_SALES)
    original_replace_all = Database.replace_all

    def fail_on_dimension_write(database, tables):
        if "fact_sales" not in tables:
            raise InterruptedError
        original_replace_all(database, tables)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Database, "replace_all", fail_on_dimension_write)
        elt_full_refresh(spark, new_extract_dir, lake.root)
    assert lake.staging.read("fact_sales").isEmpty()
    assert_matches_sql(
        elt_full_refresh,
        elt_full_refresh(spark, new_extract_dir, lake.root),
        new_extract_dir,
    )


def test_schema_enforcement_rejects_null_keys_and_oversized_strings(
    spark, lake, tmp_path
):
    properties = [
        {
            "feed_pos": feed_pos,
            "property_key": key,
            "real_estate_property_code": "1",
            "legal_dsc": text,
        }
        for feed_pos, (key, text) in enumerate(
            [(1, "\N{HOUSE BUILDING}" * 255), (2, "x" * 256), (None, "")]
        )
    ]
    loaded_df = dim_property_conformed(
        spark, write_extract(tmp_path, property_records=properties), lake.root
    )
    assert loaded_df.dtypes == list(DIM_PROPERTY.fields.items())
    assert collect_sorted_rows(loaded_df.select("property_key")) == [(1,)]
    rejected_df = lake.quarantined("dim_property_conformed").select(
        "property_key", "reason", "legal_dsc"
    )
    assert collect_sorted_rows(rejected_df) == [
        (None, "null_key", ""),
        (2, "long_text", "x" * 256),
    ]


def test_drops_only_all_null_columns(spark, lake, tmp_path):
    sales = [
        {"feed_pos": 0, "sales_type_code": ""},
        {"feed_pos": 1, "sale_amt": Decimal(0)},
    ]
    drop_empty_columns(spark, write_extract(tmp_path, sales_history=sales), lake.root)
    stored_df = spark.read.parquet(lake.path("trimmed", SALES.table))
    assert stored_df.columns == ["feed_pos", "sales_type_code", "sale_amt"]
    assert collect_sorted_rows(stored_df) == [(0, "", None), (1, None, 0)]

    drop_empty_columns(spark, write_extract(tmp_path / "empty"), lake.root)
    assert not list(tmp_path.glob("lake/trimmed/**/*.parquet"))


def test_refresh_models_writes_nothing_when_source_table_is_missing(spark, lake):
    lake.staging.replace("fact_sales", spark.range(1))
    with pytest.raises(MissingTableError, match="dim_property"):
        refresh_models(lake)
    assert lake.warehouse.tables() == []


def test_quality_gate_runs_all_declared_tests_for_each_model(spark):
    models = {
        "a": create_local_df(
            spark,
            [(1, 5), (1, -1), (1, 0), (None, None), (None, 5)],
            "key int, amount int",
        ),
        "b": spark.range(3),
    }
    tests = [
        ColumnTest("a", "key", "unique"),
        ColumnTest("a", "key", "not_null"),
        ColumnTest("a", "amount", "unique"),
        ColumnTest("a", "amount", "sale_amount"),
        ColumnTest("b", "id", "not_null"),
    ]
    report_df = build_gate_report(models.get, tests)
    assert collect_sorted_rows(report_df) == [
        ("a", "amount", "sale_amount", 1, False, False),
        ("a", "amount", "unique", 1, False, False),
        ("a", "key", "not_null", 2, False, False),
        ("a", "key", "unique", 1, False, False),
        ("b", "id", "not_null", 0, True, False),
    ]
    with pytest.raises(QualityGateError) as exc_info:
        enforce_gate(report_df)
    assert exc_info.value.failures == 5
    enforce_gate(build_gate_report(models.get, tests[-1:]))


def test_failed_publish_leaves_analytics_unchanged_and_resumes_without_reloading(
    spark, lake, tmp_path
):
    success_report_df = publish_flow(
        spark,
        write_extract(tmp_path / "good", sales_history=[make_sale(0, 9)]),
        lake.root,
    )
    assert [row.state for row in success_report_df.collect()] == ["success"] * 4
    assert lake.analytics.tables() == sorted(STAR_TABLES)

    failure_report_df = publish_flow(
        spark, write_extract(tmp_path / "bad", sales_history=INVALID_SALES), lake.root
    )
    assert collect_sorted_rows(failure_report_df)[2:] == [
        (3, "tests", "failed", None, 2),
        (4, "copy", "upstream_failed", None, None),
    ]
    assert collect_sorted_rows(
        lake.analytics.read("fact_sales").select("sales_history_key")
    ) == [(9,)]

    for _ in range(2):
        published_df = publish_flow_resume(
            spark, str(tmp_path / "no extract to reload from"), lake.root
        )
        assert collect_sorted_rows(
            published_df.select("sales_history_sur_key", "sales_history_key")
        ) == [(0, 1), (3, 3)]
        combined_df = published_df.unionByName(
            lake.quarantined("fact_sales").drop("run")
        )
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            lake.staging.read("fact_sales")
        )


def test_task_failure_is_recorded_and_skips_downstream_tasks(lake):
    def failing_load():
        raise OSError("disk full")

    assert not Publication(lake, PULL_DATE, failing_load).run()
    states = [
        row.state
        for row in Publication(lake, PULL_DATE, failing_load).report().collect()
    ]
    assert states == ["failed", "upstream_failed", "upstream_failed", "upstream_failed"]
    with pytest.raises(RuntimeError, match="as far as its tests"):
        Publication(lake, PULL_DATE, failing_load).set_failing_sales_aside()


def test_backfill_publishes_latest_passing_date_and_skips_completed_dates(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(backfill, "DATES_PER_STEP", 2)

    def make_monthly_pulls(*amounts):
        record = {
            "salesHistoryKey": 1,
            "realEstatePropertyCode": "7",
            "saleDate": "2020-01-01",
        }
        objects = [
            (
                f"Working_Zone/2024-0{month}-01/sales/1",
                datetime(2024, 1, 1),
                json.dumps([record | {"saleAmt": amount}]),
            )
            for month, amount in enumerate(amounts, 1)
        ]
        return create_local_df(spark, objects, OBJECT_SCHEMA)

    def read_published_rows():
        return collect_sorted_rows(
            lake.analytics.read(backfill.PUBLISHED_TABLE).select(
                "process_date", "sale_amt"
            )
        )

    assert len(backfill.Backfill(lake).run(make_monthly_pulls(10, 20, -30))) == 3
    assert read_published_rows() == [(date(2024, 2, 1), 20)]

    resumed_backfill = backfill.Backfill(lake)
    assert resumed_backfill.run(make_monthly_pulls(11, 21, 31, 40)) == [
        date(2024, 4, 1)
    ]
    assert read_published_rows() == [(date(2024, 4, 1), 40)]
    assert collect_sorted_rows(resumed_backfill.sales().select("sale_amt")) == [
        (-30,),
        (10,),
        (20,),
        (40,),
    ]
    assert [
        serving_date.month
        for _, serving_date in collect_sorted_rows(
            resumed_backfill.report().select("process_date", "serving_date")
        )
    ] == [1, 2, 2, 4]


def test_working_zone_recovery_is_idempotent(spark, lake, awkward_dir):
    first_report, second_report = (
        collect_sorted_rows(zone_recover_working(spark, awkward_dir, lake.root))
        for _ in range(2)
    )
    assert {outcome for _, outcome, *_ in first_report} == {
        "ok",
        "restored",
        "unarchived",
        "lost",
    }
    assert second_report == [
        (path, outcome.replace("restored", "ok"), *sizes)
        for path, outcome, *sizes in first_report
    ]


def test_json_array_files_are_loaded_in_object_key_order(spark, lake, tmp_path):
    def make_sales_json(*keys: int) -> str:
        record = {"realEstatePropertyCode": "007", "saleDate": "1980-05-04T00:00:00Z"}
        return json.dumps([record | {"salesHistoryKey": key} for key in keys], indent=1)

    pull_dir = tmp_path / "object store" / "Working_Zone" / "2024-12-01"
    (pull_dir / "sales").mkdir(parents=True)
    (pull_dir / "sales" / "2").write_text(make_sales_json(8, 7))
    (pull_dir / "sales" / "1").write_text(make_sales_json(9, 8))
    # Simulate a truncated chunk.
    (pull_dir / "sales" / "3").write_text(make_sales_json(6)[:-1])
    (pull_dir / "property_class").write_text('[{"propertyClassTypeKey": 4}]')
    (pull_dir / "dwellings_interior").write_text("[]")
    load_args = [
        "load",
        lake.root,
        "--run-date",
        "2024-12-01",
        "--objects",
        str(tmp_path / "object store"),
    ]

    (pull_dir / "property").write_text("[")
    with pytest.raises(IncompletePullError, match="of property$"):
        main(load_args)
    (pull_dir / "property").write_text("[]")
    assert main(load_args) == 0
    keys_df = lake.staging.read("fact_sales").select(
        "sales_history_sur_key", "sales_history_key"
    )
    assert collect_sorted_rows(keys_df) == [(0, 9), (1, 8), (2, 7)]
    assert collect_sorted_rows(lake.staging.read("dim_property_class")) == [
        (4, None, None)
    ]
    corrupt_objects_df = lake.quarantined("unreadable_objects").select("object_key")
    assert collect_sorted_rows(corrupt_objects_df) == [
        ("Working_Zone/2024-12-01/sales/3",)
    ]


def test_cli_runs_daily_flow(spark, lake, tmp_path, capsys):
    extract_dir = write_extract(tmp_path / "extract", sales_history=INVALID_SALES)
    calendar_path = tmp_path / "calendar.csv"
    calendar_path.write_bytes(
        b'key,day,year,month,day,weekday,quarter\r\n"20,200,504",2020-05-04,2020,5,4,0,2\r\n'
    )
    common_args = [lake.root, "--run-date", "2026-02-03"]

    assert main(["ingest", *common_args, "--extract", extract_dir]) == 0
    assert main(["publish", *common_args, "--calendar", str(calendar_path)]) == 1
    assert main(["test", lake.root]) == 1
    assert main(["publish", *common_args, "--set-aside"]) == 0
    assert (
        main(
            [
                "export",
                lake.root,
                "fact_sales",
                str(tmp_path),
                "--database",
                "analytics",
            ]
        )
        == 0
    )
    exported_df = spark.read.csv(str(tmp_path / "fact_sales"), header=True).select(
        "etl_date", "sale_date_key"
    )
    assert collect_sorted_rows(exported_df) == [("2026-02-03", "20200504")] * 2

    query = "SELECT cal_year, count(*) AS sales FROM fact_sales JOIN dim_sale_date USING (sale_date_key) GROUP BY 1"
    assert main(["sql", lake.root, query, "--output", str(tmp_path / "answer")]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (2020, 2)
    ]

    assert main(["load", *common_args]) == 0
    assert (
        lake.staging.read("dim_sale_date").count()
        == (date(2021, 1, 1) - date(1980, 1, 1)).days
    )
    assert main(["run", "sales_seasonality", extract_dir]) == 0
    assert "seasonal_index" in capsys.readouterr().out
    assert (
        main(["profile", lake.root, "fact_sales"]) == main(["tables", lake.root]) == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "duplicate_count" in stdout
        and "std_value" in stdout
        and lake.analytics.locations()["fact_sales"] in stdout
    )
