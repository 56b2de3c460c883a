"""End-to-end tests for flows that reuse a lake across run dates, recoveries and user-defined models."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import lit

from deedmart.cli import main
from deedmart.feeds import PARCEL_COLUMN
from deedmart.jobs import all_jobs
from deedmart.plans.flows import zone_restore_publish
from deedmart.plans.load import load_star
from deedmart.plans.publish import (
    ConcurrentPublishError,
    Publication,
    analytics_copy,
    publish_flow,
    publish_flow_resume,
)
from deedmart.plans.records import load_profile_history
from deedmart.quality.gate import ColumnTest
from deedmart.quality.load_records import read_lineage, read_profiles
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.warehouse.models import Model
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.extracts import make_sale, write_extract


def make_sales_object(object_key: str, *amounts: int | None, first: int = 1) -> dict:
    """Build a raw object store entry with one sale per amount."""
    common_fields = {"realEstatePropertyCode": "7", "saleDate": "2020-05-04"}
    records = [
        common_fields | {"salesHistoryKey": sale_key, "saleAmt": amount}
        for sale_key, amount in enumerate(amounts, first)
    ]
    return {
        "object_key": object_key,
        "modified_at": datetime(2024, 12, 1),
        "body": json.dumps(records),
    }


def test_extra_warehouse_table_is_preserved_and_fully_copied(spark, lake, empty_dir):
    lake.warehouse.replace("seventh", spark.range(5))
    report_df = analytics_copy(spark, empty_dir, lake.root)
    assert collect_sorted_rows(report_df.filter("table_name = 'seventh'")) == [
        ("seventh", 5, 5, 1, 0, 0)
    ]


def test_resuming_superseded_run_never_publishes_rows_from_another_date(
    spark, lake, tmp_path
):
    def get_extract_dir(run_date: date) -> str:
        return str(tmp_path / str(run_date))

    first_date, second_date = run_dates = date(2025, 1, 1), date(2025, 1, 2)
    for run_date in run_dates:
        write_extract(
            tmp_path / str(run_date),
            sales_history=[
                make_sale(0, run_date.day),
                make_sale(1, -run_date.day, sale_amt=Decimal(-1)),
            ],
        )
        publish_flow(spark, get_extract_dir(run_date), lake.root, run_date)
    for metadata_df in (read_profiles(lake), read_lineage(lake)):
        assert collect_sorted_rows(metadata_df.select("run_date").distinct()) == [
            (first_date,),
            (second_date,),
        ]

    with pytest.raises(ConcurrentPublishError):
        Publication(lake, first_date, pytest.fail).set_failing_sales_aside()
    published_df = publish_flow_resume(
        spark, get_extract_dir(first_date), lake.root, first_date
    )
    assert collect_sorted_rows(
        published_df.select("etl_date", "sales_history_key")
    ) == [(first_date, 1)]
    assert collect_sorted_rows(
        lake.quarantined("fact_sales").select("run", "sales_history_key")
    ) == [(first_date, -1)]

    lake.analytics.replace(
        "fact_sales", published_df.withColumn("etl_date", lit(second_date))
    )
    with pytest.raises(ConcurrentPublishError):
        publish_flow_resume(spark, get_extract_dir(first_date), lake.root, first_date)


def test_custom_models_build_in_dependency_order_and_custom_test_blocks_publish(
    spark, lake, tmp_path
):
    extract = Extract(
        spark,
        write_extract(
            tmp_path / "extract",
            sales_history=[make_sale(0, 1), make_sale(1, 2), make_sale(2, None)],
        ),
    )
    models = [
        Model(
            "doubled",
            ["revenue"],
            lambda revenue: revenue.selectExpr("2 * amount as amount"),
        ),
        Model(
            "revenue",
            ["fact_sales"],
            lambda fact: fact.selectExpr("sum(sale_amt) as amount"),
        ),
    ]

    def make_publish_run(max_amount: int) -> Publication:
        load = partial(load_star, lake, extract.feed, extract.calendar(), PULL_DATE)
        tests = [
            ColumnTest(
                "doubled", "amount", "plausible", lambda amount: amount > max_amount
            )
        ]
        return Publication(lake, PULL_DATE, load, models, tests, set_aside=True)

    assert not make_publish_run(399).run() and lake.analytics.tables() == []
    assert make_publish_run(400).resume() and collect_sorted_rows(
        lake.analytics.read("doubled")
    ) == [(400,)]


@pytest.mark.parametrize(
    "reads", [{"a": "b", "b": "a"}, {"a": "absent"}, {"fact_sales": "dim_property"}]
)
def test_model_cycles_unknown_dependencies_and_name_conflicts_fail_fast(lake, reads):
    with pytest.raises(ValueError):
        Publication(
            lake,
            PULL_DATE,
            pytest.fail,
            [Model(name, [table], pytest.fail) for name, table in reads.items()],
        )


def test_corrupt_pull_is_recovered_published_and_queried_without_source_extract(
    spark, lake, tmp_path, capsys
):
    sales = [
        make_sale(n, n, sale_date=f"{2018 + n}-05-04", sale_amt=Decimal(100 + n))
        for n in range(3)
    ]
    property_record = {
        "feed_pos": 0,
        "property_key": 1,
        PARCEL_COLUMN: "7",
        "property_zip_code": "01",
        "property_class_type_dsc": "A",
    }
    tables = {
        "property_records": [property_record],
        "property_classes": [
            {"property_class_type_key": key, "property_class_type_dsc": "A"}
            for key in (1, 2)
        ],
        "dwelling_interiors": [
            {
                "feed_pos": 0,
                PARCEL_COLUMN: "7",
                "finished_area_square_feet_qty": 50,
                "bedroom_cnt": 2,
            }
        ],
    }
    extract_dir = write_extract(
        tmp_path / "pulled",
        sales_history=[*sales, make_sale(9, 9, sale_amt=Decimal(-1))],
        **tables,
    )
    valid_extract_dir = write_extract(
        tmp_path / "passing", sales_history=sales, **tables
    )
    assert main(["ingest", lake.root, "--extract", extract_dir]) == 0
    # Simulate corruption by truncating the working zone files.
    for part_file in tmp_path.glob("lake/Working_Zone/sales/*/part-*"):
        part_file.write_bytes(part_file.read_bytes()[:-9])

    capsys.readouterr()
    for expected_outcomes in (["restored", "ok", "ok", "ok"], ["ok"] * 4):
        assert main(["recover", lake.root]) == 0
        assert capsys.readouterr().out.split()[1::2] == expected_outcomes
    assert (
        main(["publish", lake.root]),
        main(["publish", lake.root, "--set-aside"]),
    ) == (1, 0)
    assert (
        main(["history", lake.root])
        == main(["run", "sales_seasonality", lake.root])
        == 0
    )

    def assert_report_matches_sql(job_name: str) -> None:
        assert_matches_sql(
            all_jobs()[job_name],
            all_jobs()[job_name](spark, lake.root),
            valid_extract_dir,
        )

    report_jobs = (
        "sales_wide_mart",
        "repeat_sale_pairs",
        "price_per_square_foot",
        "turnover_by_zip_year",
        "sales_cube",
    )
    run_concurrently(
        spark,
        [partial(assert_report_matches_sql, job_name) for job_name in report_jobs],
    )


def test_restored_objects_are_published(spark, lake, tmp_path):
    objects = [
        make_sales_object("Landing_Zone/2024-12-01/sales/1", 10, 20),
        make_sales_object("Working_Zone/2024-12-01/sales/1", -1),
        make_sales_object("Landing_Zone/2024-12-01/sales/2", None, first=3),
        make_sales_object("Working_Zone/2024-12-01/sales/3", 5, first=4),
        make_sales_object("Working_Zone/2024-12-01/sales/4", 1, first=5)
        | {"body": None},
        make_sales_object("Landing_Zone/2024-11-01/sales/1", 1, first=6),
    ]
    report_rows = collect_sorted_rows(
        zone_restore_publish(
            spark, write_extract(tmp_path / "extract", zone_objects=objects), lake.root
        )
    )
    assert report_rows[-2] == ("dim_sales_type", 2, 1, 1, 1, 1, 0, None, True)
    assert report_rows[-1] == ("fact_sales", 2, 1, 4, 4, 10, 9, 35, True)
    assert {row[1:] for row in report_rows[:-2]} == {(0, 0, 0, 0, 0, 0, None, True)}
    assert lake.analytics.read("fact_sales").count() == 4


def test_profile_history_records_each_load_with_deltas(spark, lake, tmp_path):
    objects = [
        make_sales_object("Working_Zone/2024-11-01/sales/1", 10, 10, 40, None),
        make_sales_object("Working_Zone/2024-10-01/sales/1", 10),
        make_sales_object("Working_Zone/2024-02-30/sales/1", 10),
        make_sales_object("Working_Zone/2024-09-01/other/1", 10),
    ]
    history_df = load_profile_history(
        spark, write_extract(tmp_path / "extract", zone_objects=objects), lake.root
    )
    assert history_df.count() == 2 * 46
    amount_profiles_df = history_df.filter("column_name = 'sale_amt'").drop(
        "table_name", "column_name"
    )
    assert_same_rows(
        collect_sorted_rows(amount_profiles_df),
        [
            (
                date(2024, 10, 1),
                "decimal(18,2)",
                1,
                0,
                0,
                10.0,
                None,
                10.0,
                10.0,
                10.0,
                10.0,
                10.0,
                None,
                None,
            ),
            (
                date(2024, 11, 1),
                "decimal(18,2)",
                4,
                1,
                1,
                20.0,
                300**0.5,
                10.0,
                10.0,
                10.0,
                25.0,
                40.0,
                3,
                1,
            ),
        ],
    )
