"""Test jobs on small inputs against hand-computed results, covering ties, nulls and boundary values.

All test data is synthetic, including the malformed JSON bodies.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from deedmart.feeds import BATHROOM_COLUMNS, CLASSES, PARCEL_COLUMN
from deedmart.jobs import all_jobs
from deedmart.sources.extract import PULL_DATE
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import make_sale, write_extract

MAY_4 = date(2020, 5, 4)
NOON = datetime(2024, 12, 1, 12)
OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)

_COLUMN_ALIASES = {
    "amount": "sale_amt",
    "area": "finished_area_square_feet_qty",
    "beds": "bedroom_cnt",
    "city": "property_city_name",
    "class": "property_class_type_dsc",
    "class_code": "property_class_type_code",
    "code": PARCEL_COLUMN,
    "day": "sale_date",
    "description": "sales_type_dsc",
    "property": "property_key",
    "street": "property_street_nbr_name_text",
    "type": "sales_type_code",
    "zip": "property_zip_code",
}


def _records(
    key_column: str, defaults: dict, column_names: str, rows: tuple
) -> list[dict]:
    """Build records in feed order. ``key_column`` defaults to the 1-based row number."""
    columns = [
        {"key": key_column, **_COLUMN_ALIASES}.get(name, name)
        for name in column_names.split()
    ]
    overrides = (
        dict(zip(columns, row if len(columns) > 1 else [row], strict=True))
        for row in rows
    )
    return [
        {**defaults, "feed_pos": index, key_column: index + 1, **values}
        for index, values in enumerate(overrides)
    ]


def sales(column_names: str, *rows) -> dict:
    return {
        "sales_history": _records(
            "sales_history_key", make_sale(0, 0), column_names, rows
        )
    }


def properties(column_names: str, *rows) -> dict:
    return {
        "property_records": _records(
            "property_key",
            {PARCEL_COLUMN: "7", "property_zip_code": "z"},
            column_names,
            rows,
        )
    }


def make_interiors(column_names: str, *rows) -> dict:
    defaults = {PARCEL_COLUMN: "7", **dict.fromkeys(BATHROOM_COLUMNS, 1)}
    return {
        "dwelling_interiors": _records(
            "improvement_interior_key", defaults, column_names, rows
        )
    }


def classes(*rows: tuple) -> dict:
    return {
        "property_classes": [
            dict(zip(CLASSES.fields, row, strict=True)) for row in rows
        ]
    }


def calendar(*days: str) -> dict:
    rows = [
        {
            "sale_date_key": day.replace("-", ","),
            "sale_date": day,
            "cal_year": int(day[:4]),
        }
        for day in days
    ]
    return {"sale_calendar": [row | {"cal_quarter": 2} for row in rows]}


def objects(bodies: dict[str, str | None]) -> dict:
    return {
        "zone_objects": [
            {"object_key": key, "modified_at": NOON, "body": body}
            for key, body in bodies.items()
        ]
    }


def responses(*rows: tuple) -> dict:
    defaults = {
        "fetched_at": NOON,
        "request_url": "/api/SalesHistory?next=/x",
        "page_top": 2,
    }
    return {
        "feed_pages": _records(
            "response_id", defaults, "scan_id page_skip http_status body", rows
        )
    }


SALES_WITH_TWO_DESCRIPTIONS = sales(
    "key type description amount",
    (1, "M", "a", -1),
    (2, "X", "a", 0),
    (None, "M", None, None),
)
SCANS = responses(
    (1, 0, 200, '[{"salesHistoryKey": 1}, {'),
    (
        1,
        0,
        200,
        '[{"salesHistoryKey": 1, "saleAmt": 1.005}, {"salesHistoryKey": "2", "saleDate": "x\\u0041"}]',
    ),
    (1, 0, 200, '[{"salesHistoryKey": 9}, {}]'),
    (1, 2, 503, "[]"),
    (1, 2, None, None),
    (1, 4, 200, '[{"salesHistoryKey": 5}]'),
    (1, 6, 200, "[{}]"),
    (1, 8, 500, None),
    (2, 0, 200, '{"error": 1}'),
    (3, 0, 200, "[]"),
)
ARCHIVE = objects(
    {
        "Landing_Zone/2024-10-01/sales/1": '[{"salesHistoryKey":1,"saleAmt":5},{"salesHistoryKey":2,"saleAmt":6}]',
        "Landing_Zone/2024-10-01/sales/2": '[{"salesHistoryKey":1,"saleAmt":9},{"salesHistoryKey":3,"saleAmt":7}]',
        "Landing_Zone/2024-11-01/sales/1": '[{"salesHistoryKey": 1, "saleAmt": 5.0}, {"salesHistoryKey": 4}]',
        "Landing_Zone/2024-11-01/sales/2": '[{"salesHistoryKey": 2, "saleAmt": "6", "saleDate": "\\u00e9"}]',
        "Landing_Zone/2024-11-01/sales/3": '[{"salesHistoryKey": 3',
        "Working_Zone/2024-11-01/sales/1": '[{"salesHistoryKey": 8}]',
    }
)
REJECTED_SALES = sales(
    "key day code",
    *(
        (1, "1980-01-01", "7"),
        (1, "2020-05-04", "x"),
        (1, "2020-05-04", "7"),
        (2, None, "7"),
        (3, "1980-01-02", " 7"),
    ),
)
CLASSIFIED_PROPERTIES = properties(
    "class_code class",
    ("1", "Flat"),
    ("9", "Flat"),
    ("2", "House"),
    (None, None),
    ("1", "FLAT"),
    ("1", "Flat"),
) | classes((1, "1", "Flat"), (3, "2", "House"), (2, "2", "House"), (4, None, None))
REPEAT_SALES = sales(
    "property day amount",
    *(
        (1, "2019-05-05", 100),
        (1, "2020-05-04", 150),
        (1, "2020-05-04", 300),
        (1, "2020-06-01", 0),
    ),
    *((1, "2021-05-05", 150), (None, "2021-05-05", 10)),
) | properties("zip", "z", "z")

EXAMPLES = {
    "quality_failing_rows": (
        SALES_WITH_TWO_DESCRIPTIONS,
        [("unique", 1, 2, -1), ("sale_amount", 1, 2, -1), ("not_null", None, 2, None)],
    ),
    "fact_sales_by_code": (
        SALES_WITH_TWO_DESCRIPTIONS | calendar("2020-05-04"),
        [
            (PULL_DATE, 0, 1, 7, 1, 1, 20200504, -1),
            (PULL_DATE, 1, 1, 7, 1, 3, 20200504, -1),
            (PULL_DATE, 2, 2, 7, 1, 2, 20200504, 0),
            (PULL_DATE, 3, None, 7, 1, 1, 20200504, None),
            (PULL_DATE, 4, None, 7, 1, 3, 20200504, None),
        ],
    ),
    "dwelling_interior_rollup": (
        make_interiors(
            "key code beds two_fixture_bathroom_cnt",
            *(
                (1, "007", 2, 1),
                (2, " 7", -1, None),
                (1, "7", 50, 1),
                (3, "8", None, None),
                (4, "7.0", 9, 1),
            ),
        ),
        [(7, 1, 4), (8, None, None)],
    ),
    "comparable_sales": (
        sales(
            "property amount",
            (1, 5),
            (1, 10),
            (1, 0),
            (2, 20),
            (3, 30),
            (4, 40),
            (5, 50),
        )
        | properties(
            "code zip", ("1", "z"), ("2", "z"), ("3", "z"), ("4", "other"), ("5", "z")
        )
        | make_interiors(
            "code area",
            ("1", 90),
            ("2", 60),
            ("2", 40),
            ("2", -1),
            ("3", 110),
            ("4", 100),
            ("5", 0),
        ),
        [
            *((1, 2020, 1, 2, 10, 20), (1, 2020, 2, 3, 20, 30)),
            *((2, 2020, 1, 1, 10, 10), (2, 2020, 2, 3, 10, 30)),
            *((3, 2020, 1, 2, 10, 20), (3, 2020, 2, 1, 20, 10)),
        ],
    ),
    "sales_cube": (
        sales("property type amount", (1, "M", 1), (1, "X", 2), (None, "X", None))
        | properties("city", "C"),
        [
            (level + year_grouping_bit, year, *rest)
            for year_grouping_bit, year in ((0, 2020), (4, None))
            for level, *rest in (
                *(
                    (0, "C", "M", 1, 1, 1),
                    (0, "C", "X", 1, 1, 2),
                    (0, None, "X", 1, 0, None),
                ),
                *((1, "C", None, 2, 1, 3), (1, None, None, 1, 0, None)),
                *(
                    (2, None, "M", 1, 1, 1),
                    (2, None, "X", 2, 1, 2),
                    (3, None, None, 3, 1, 3),
                ),
            )
        ],
    ),
    "star_sales_by_year_class": (
        sales(
            "property day amount",
            (3, "2020-05-04", -1),
            (3, "2020-05-04", 4),
            (None, "2020-05-05", None),
        )
        | CLASSIFIED_PROPERTIES
        | calendar("2020-05-04"),
        [(2020, 2, "House", 2, 2, 3, 1.5), (None, None, None, 1, 0, None, None)],
    ),
    "star_sales_type_mix": (
        sales("type amount", ("X", 0), ("M", 5), ("M", -1), ("M", None))
        | calendar("2020-05-04"),
        [
            (2020, 2, 1, "X", "Open market", 1, 1, 0, 0.25),
            (2020, 2, 2, "M", "Open market", 3, 2, 5, 0.75),
        ],
    ),
    "repeat_sale_pairs": (
        REPEAT_SALES,
        [
            (2, 1, MAY_4, 150, 1, date(2019, 5, 5), 100, 365, 1.5, True),
            (3, 1, MAY_4, 300, 2, MAY_4, 150, 0, 2.0, True),
            (5, 1, date(2021, 5, 5), 150, 3, MAY_4, 300, 366, 0.5, False),
        ],
    ),
    "trailing_market_benchmark": (
        REPEAT_SALES,
        [
            (1, "z", date(2019, 5, 5), 100, 0, None, None),
            (2, "z", MAY_4, 150, 1, 100.0, 1.5),
            (3, "z", MAY_4, 300, 1, 100.0, 3.0),
            (5, "z", date(2021, 5, 5), 150, 0, None, None),
        ],
    ),
    "zip_median_price_growth": (
        REPEAT_SALES,
        [
            *(
                ("z", 2019, 1, 100.0, None),
                ("z", 2020, 2, 225.0, 2.25),
                ("z", 2021, 1, 150.0, 2 / 3),
            ),
            (None, 2021, 1, 10.0, None),
        ],
    ),
    "turnover_by_zip_year": (
        REPEAT_SALES,
        [
            ("z", 2019, 2, 1, 1, 0.5),
            ("z", 2020, 2, 3, 1, 0.5),
            ("z", 2021, 2, 1, 1, 0.5),
        ],
    ),
    "holding_period_survival": (
        REPEAT_SALES,
        [(2010, 1, 1, 1, 0, 0.0), (2020, 0, 3, 2, 0, 1 / 3), (2020, 3, 1, 0, 1, 1 / 3)],
    ),
    "latest_sale_per_property": (
        sales("day amount", ("2020-05-04", 1), ("2020-05-04", None), ("2019-01-01", 3))
        | properties("zip", "z", None),
        [
            (1, "z", 3, date(2019, 1, 1), 2, MAY_4, None, "Open market"),
            (2, "Not Applicable", 0, *[None] * 5),
        ],
    ),
    "sales_seasonality": (
        sales("day", "2020-05-04", "2020-05-03T23:00:00-05:00", "2029-12-31"),
        [
            (2020, 5, 2, 1, 0, 0, 0, 0, 0, 1, 8.0),
            (2020, 12, 1, 1, 0, 0, 0, 0, 0, 0, 4.0),
        ],
    ),
    "building_sales_summary": (
        sales("amount", 1, None)
        | properties("street", " 1  Elm é", "1 ELM é ", "1 ELM É", "Elm", "Elm"),
        [("z", "1 ELM é", 2, 2, 1, 1, MAY_4)],
    ),
    "multi_parcel_deals": (
        sales("property amount", (2, 9), (1, 9), (1, 9), (3, 9), (1, 0), (2, 0))
        | properties("zip", "z", "z", "Z"),
        [(MAY_4, 9, "M", "z", 3, 2, 1, 18)],
    ),
    "parcel_identity_groups": (
        sales("property code", (3, "010"), (3, "20"), (None, "1"))
        | properties("code", "10", "20", "30", "1"),
        [(1, 1, 3, 3), (2, 1, 3, 3), (3, 1, 3, 3), (4, 4, 1, 1)],
    ),
    "price_by_bed_bath": (
        sales("code amount", ("7", 1), ("7", 4), ("7", 0), ("8", 2))
        | make_interiors("beds", 1, 2),
        [(2020, 3, 8, 2, 1, 4, 2.5), (2020, None, None, 1, 2, 2, 2.0)],
    ),
    "price_deciles_by_year": (
        sales("amount", 2, 1, 1, 0),
        [
            (2020, 1, 1, 1, 1, 1, 0.25),
            (2020, 4, 1, 1, 1, 1, 0.25),
            (2020, 7, 1, 2, 2, 2, 0.5),
        ],
    ),
    "price_outliers": (
        sales("amount", 70, 100, 110, 120, Decimal("150.01")),
        [(5, 2020, None, Decimal("150.01"), 100.0, 120.0, "high")],
    ),
    "price_per_square_foot": (
        sales("code amount", ("7", 100), ("8", 100), ("9", 100))
        | make_interiors(
            "code area", ("7", 4), ("7", 6), ("7", -1), ("8", 40), ("9", 0)
        ),
        [(None, 2020, 2, 6.25, 4.0)],
    ),
    "top_sales_by_zip_year": (
        sales("amount", 1, 1, 1, 1, 1, 2) | properties("street", "1 Elm"),
        [
            ("z", 2020, 1, 6, 1, MAY_4, 2, "1 Elm"),
            *[("z", 2020, n + 1, n, 1, MAY_4, 1, "1 Elm") for n in range(1, 5)],
        ],
    ),
    "feed_scan_audit": (
        SCANS,
        [
            (1, "SalesHistory", 8, 4, 3, 1, 5, False),
            (2, "SalesHistory", 1, 1, 0, 0, None, False),
            (3, "SalesHistory", 1, 0, 0, 0, 0, True),
        ],
    ),
    "feed_refetch_plan": (
        SCANS,
        [
            (1, 2, "failed", 2, None),
            (2, 0, "failed", 1, 200),
            (2, 2, "continue", 0, None),
        ],
    ),
    "feed_pages_decode": (
        SCANS,
        [
            (1, 0, 0, 1, *[None] * 4, Decimal("1.01"), None),
            (1, 0, 1, *[None] * 6, "xA"),
            (1, 4, 0, 5, *[None] * 6),
        ],
    ),
    "zone_listing": (
        objects(
            {
                "Landing_Zone/2024-10-01/sales/1": '[{"é":1},{}]',
                "Landing_Zone/2024-10-01/sales/2": None,
                "Landing_Zone/2024-02-30/sales/1": "[]",
                "Landing_Zone/2024-10-01/sales/a/b": "[1]",
            }
        ),
        [
            ("Landing_Zone", OCTOBER, "sales", 2, 1, 2, 13, NOON),
            (None, None, None, 2, 1, 0, 5, NOON),
        ],
    ),
    "zone_archive_convert": (
        ARCHIVE,
        [("sales", OCTOBER, 4, 3, 20, 0), ("sales", NOVEMBER, 3, 3, 16, 1)],
    ),
    "zone_snapshot_diff": (
        ARCHIVE,
        [
            (NOVEMBER, OCTOBER, 2, "changed", 6, None),
            (NOVEMBER, OCTOBER, 3, "deleted", 7, None),
            (NOVEMBER, OCTOBER, 4, "inserted", None, None),
        ],
    ),
    "zone_schema_drift": (
        ARCHIVE,
        [
            ("sales", OCTOBER, "salesHistoryKey", 0, 0, 4, 0, 0, False),
            ("sales", OCTOBER, "saleAmt", 0, 0, 4, 0, 0, False),
            ("sales", OCTOBER, "saleDate", 4, 0, 0, 0, 0, False),
            ("sales", NOVEMBER, "salesHistoryKey", 0, 0, 3, 0, 0, False),
            ("sales", NOVEMBER, "saleAmt", 1, 0, 1, 1, 0, True),
            ("sales", NOVEMBER, "saleDate", 2, 0, 0, 1, 0, True),
        ],
    ),
    "calendar_gaps": (
        sales("day", "2020-05-01", "2020-05-06")
        | calendar("2020-05-03", "2020-05-05", "2020-05-06"),
        [(date(2020, 5, 1), date(2020, 5, 2), 2, 1, 100), (MAY_4, MAY_4, 1, 0, None)],
    ),
    "class_match_audit": (
        CLASSIFIED_PROPERTIES,
        [
            *(
                ("1", "Flat", 2, 1, "ok"),
                ("9", "Flat", 1, 1, "code_differs"),
                ("2", "House", 1, 2, "ambiguous"),
            ),
            *(
                ("1", "FLAT", 1, 0, "unmatched"),
                ("Not Applicable", "Not Applicable", 1, 0, "unmatched"),
            ),
        ],
    ),
    "orphan_references": (
        sales("property code", (1, "7"), (None, "8"), (9, "8"), (9, "07"))
        | CLASSIFIED_PROPERTIES
        | make_interiors("code", "7", "7", "5"),
        [
            *(("sale_property", 4, 1, 2, 1), ("sale_interior", 4, 0, 2, 1)),
            *(("interior_property", 3, 0, 1, 1), ("property_class", 6, 0, 2, 2)),
        ],
    ),
    "duplicate_key_report": (
        REJECTED_SALES | properties("key", None, None),
        [
            ("sales", 1, 3, 3, 0, 2, "real_estate_property_code,sale_date"),
            ("property", None, 2, 1, 0, 1, ""),
        ],
    ),
    "rejected_rows": (
        REJECTED_SALES,
        [
            *(
                ("sales", 0, 1, "too_early", None, "7"),
                ("sales", 1, 1, "bad_code", None, "x"),
            ),
            *(
                ("sales", 2, 1, "repeat", 1, "7"),
                ("sales", 3, 2, "bad_date", None, "7"),
            ),
        ],
    ),
    "load_reconciliation": (
        REJECTED_SALES | CLASSIFIED_PROPERTIES,
        [
            ("sales", 5, 2, 1, 1, 0, 1, 500, 100),
            ("property", 6, 0, 0, 0, 1, 7, None, None),
            ("dwellings_interior", 0, 0, 0, 0, 0, 0, None, None),
        ],
    ),
    "declared_schema_checks": (
        sales("key description", (None, "x" * 255), (2**31, "x" * 256))
        | CLASSIFIED_PROPERTIES,
        [
            ("dim_sale_date", "sale_date_key", 0, 0, 0, 0, 0, True),
            ("dim_sales_type", "sales_type_key", 2, 0, 0, 1, 0, False),
            ("dim_dwellings_interior", "improvement_interior_key", 0, 0, 0, 0, 0, True),
            ("dim_property_class", "property_class_type_key", 4, 0, 0, 0, 0, True),
            ("dim_property", "property_key", 7, 0, 1, 0, 0, False),
            ("fact_sales", "sales_history_key", 2, 1, 0, 0, 1, False),
        ],
    ),
    "declared_tables_load": (
        sales("key description", (None, "x" * 255), (2, "x" * 256))
        | CLASSIFIED_PROPERTIES,
        [
            *(
                ("dim_sale_date", 0, 0, 0, 0),
                ("dim_sales_type", 1, 0, 1, 0),
                ("dim_dwellings_interior", 0, 0, 0, 0),
            ),
            *(
                ("dim_property_class", 4, 0, 0, 0),
                ("dim_property", 6, 0, 0, 1),
                ("fact_sales", 1, 1, 0, 0),
            ),
        ],
    ),
    "parcel_code_repairs": (
        sales(
            "property code", (1, "7.0"), (1, "00-08"), (1, None), (2, "N/A"), (1, "7")
        )
        | properties("code", "7"),
        [
            *((0, 1, 1, "7.0", 7, "confirmed"), (1, 2, 1, "00-08", 8, "reformatted")),
            *((2, 3, 1, None, 7, "property"), (3, 4, 2, "N/A", None, "none")),
        ],
    ),
    "address_variants": (
        properties(
            "city zip",
            ("Elm", "01234"),
            ("Elm", "1234"),
            ("ELM ", "01234-5678"),
            ("Oak", "1234"),
        ),
        [
            ("property_city_name", "ELM ", "Elm", 1),
            ("property_zip_code", "1234", "01234", 2),
            ("property_zip_code", "01234-5678", "01234", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected examples concurrently, since a single job leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    extract_dirs = {
        name: write_extract(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in job_names
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda job_name: collect_sorted_rows(
                    all_jobs()[job_name](spark, extract_dirs[job_name])
                ),
                name,
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
