"""Tests for paginated feeds. HTTP requests are stubbed with a function, so no server is needed."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from urllib.parse import parse_qs, urlsplit

import pytest

from deedmart.feeds import CLASSES, SALES
from deedmart.plans.ingest import Pull
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.sources.paged import (
    HttpEndpoint,
    PageError,
    StoredEndpoint,
    http_get,
    scan,
)
from deedmart.storage.zones import IncompletePullError
from tests.comparing import collect_sorted_rows
from tests.extracts import make_sale, write_extract

BASE_URL = "https://register.example/api"


def make_fake_endpoint(
    spark, num_records: int, faults: dict[int, list[tuple]] | None = None
) -> HttpEndpoint:
    """Build a fake endpoint serving ``num_records`` property classes.

    ``faults`` maps a page offset to the faulty responses returned before the valid one.
    """
    call_counts = Counter()

    def fake_get(url: str) -> tuple:
        query = parse_qs(urlsplit(url).query)
        skip = int(query["$skip"][0])
        top = int(query["$top"][0])
        records = [
            {"propertyClassTypeKey": 100 + offset}
            for offset in range(skip, min(skip + top, num_records))
        ]
        responses = [*(faults or {}).get(skip, []), (200, json.dumps(records))]
        call_counts[skip] += 1
        return responses[call_counts[skip] - 1]

    return HttpEndpoint(
        spark,
        BASE_URL,
        CLASSES,
        page_size=4,
        connections=2,
        attempts=4,
        pause=0,
        get=fake_get,
    )


@pytest.mark.parametrize("size", [0, 3, 8, 9, 32])
def test_http_scan_stops_at_partial_or_empty_page(spark, size):
    records_df = scan(make_fake_endpoint(spark, size)).select(
        "feed_pos", "page_skip", CLASSES.key
    )
    assert collect_sorted_rows(records_df) == [
        (offset, offset - offset % 4, 100 + offset) for offset in range(size)
    ]


def test_scan_retries_failed_requests(spark):
    assert (
        scan(
            make_fake_endpoint(
                spark, 6, {0: [(None, None), (503, "[]"), (200, '[{"cut')]}
            )
        ).count()
        == 6
    )


@pytest.mark.parametrize(
    "answer",
    [(500, "[]"), (200, '{"error": "quota"}'), (200, "[1]"), (200, str([{}] * 5))],
)
def test_scan_raises_when_page_retries_are_exhausted(spark, answer):
    with pytest.raises(PageError, match="offset 4"):
        scan(make_fake_endpoint(spark, 10, {4: [answer] * 4}))


def test_scan_ignores_failures_after_last_page(spark):
    assert scan(make_fake_endpoint(spark, 3, {4: [(500, None)] * 4})).count() == 3


def test_scan_raises_on_records_after_partial_page(spark):
    with pytest.raises(PageError, match="offset 8"):
        scan(make_fake_endpoint(spark, 17, {8: [(200, "[{}]")]}))


def test_scan_starts_at_requested_page(spark):
    assert collect_sorted_rows(
        scan(make_fake_endpoint(spark, 14), first_page=3).select("feed_pos")
    ) == [(12,), (13,)]


@pytest.mark.parametrize("answers", [[(500, None)] * 4, [(200, "[{}]")]])
def test_resumed_pull_fetches_only_missing_pages_and_matches_uninterrupted_pull(
    spark, lake, answers
):
    def read_records():
        return collect_sorted_rows(
            lake.working.read(CLASSES, PULL_DATE).select("feed_pos", CLASSES.key)
        )

    with pytest.raises(PageError):
        Pull(lake, CLASSES, PULL_DATE).run(
            lambda feed: make_fake_endpoint(spark, 22, {8: answers})
        )
    with pytest.raises(IncompletePullError):
        read_records()

    # Pages that are already stored now return HTTP 410, so refetching any of them would fail the pull.
    stored_page_faults = dict.fromkeys((0, 4, 12), [(410, None)] * 4)
    pull = Pull(lake, CLASSES, PULL_DATE)
    pull.run(
        lambda feed: make_fake_endpoint(spark, 22, stored_page_faults), resume=True
    )
    pull.run(pytest.fail, resume=True)
    assert read_records() == [(offset, 100 + offset) for offset in range(22)]
    attempts_df = pull.paged_records().select("page_skip", "attempt").distinct()
    assert collect_sorted_rows(attempts_df) == [
        (0, 1),
        (4, 1),
        (8, 2),
        (12, 1),
        (16, 2),
        (20, 2),
    ]


def test_request_url_includes_field_list_and_date_filter(spark):
    url = urlsplit(HttpEndpoint(spark, BASE_URL, SALES).query)
    assert url.path == "/api/SalesHistory"
    assert parse_qs(url.query) == {
        "$select": [
            "salesHistoryKey,propertyKey,realEstatePropertyCode,salesTypeCode,salesTypeDsc,saleAmt,saleDate"
        ],
        "$filter": ["saleDate gt 1980-01-01"],
        "$top": ["10000"],
    }


def test_http_get_returns_no_status_or_body_on_connection_failure(tmp_path):
    (tmp_path / "page").write_text("[]")
    assert http_get((tmp_path / "page").as_uri())[1] == "[]"
    assert http_get((tmp_path / "missing").as_uri()) == (None, None)


@pytest.mark.parametrize("size", [5, 6, 7])
def test_stored_endpoint_paginates_filtered_rows(spark, tmp_path, size):
    amount = Decimal("9999999999999999.99")
    included_sales = [
        make_sale(1000 * offset, 1, sale_amt=amount, real_estate_property_code=" N/A")
        for offset in range(size)
    ]
    excluded_sales = [
        make_sale(1, 2, sale_date="1980-01-01T23:59:59Z"),
        make_sale(2, 3, sale_date=None),
    ]
    sales_df = Extract(
        spark,
        write_extract(
            tmp_path, sales_history=[*excluded_sales, *reversed(included_sales)]
        ),
    ).feed(SALES)
    expected = [
        (row["feed_pos"], offset // 3 * 3, *map(row.get, SALES.fields))
        for offset, row in enumerate(included_sales)
    ]
    assert (
        collect_sorted_rows(scan(StoredEndpoint(sales_df, SALES, page_size=3)))
        == expected
    )
