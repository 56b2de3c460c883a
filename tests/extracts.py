"""Small test extracts. All values, including the malformed text, are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedmart.feeds import (
    BATHROOM_COLUMNS,
    CLASSES,
    FEEDS,
    INTERIORS,
    PROPERTIES,
    SALES,
    Feed,
    source_name,
)
from deedmart.sources.extract import CALENDAR_SCHEMA, OBJECT_SCHEMA, RESPONSE_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def _fields(schema: str) -> dict[str, str]:
    return dict(field.split() for field in schema.split(", "))


TABLES = {
    SALES.table: {**SALES.record_fields, "sale_note": "string"},
    PROPERTIES.table: PROPERTIES.record_fields,
    INTERIORS.table: INTERIORS.record_fields,
    CLASSES.table: CLASSES.fields,
    "sale_calendar": _fields(CALENDAR_SCHEMA),
    **{
        feed.updates_table: feed.update_fields
        for feed in (SALES, PROPERTIES, INTERIORS)
    },
    "feed_pages": _fields(RESPONSE_SCHEMA),
    "zone_objects": _fields(OBJECT_SCHEMA),
}

EDGE_CASE_TEXT = (
    None,
    "",
    " ",
    "  padded  ",
    "007",
    'a,b"c',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "\ttab",
    "#hash",
    "null",
    "\N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT} \N{HOUSE BUILDING}",
    "\N{HOUSE BUILDING}" * 255,
    "x" * 256,
    'long, "quoted"\n' * 2_000,
)

_CODES = [f"{number:08d}" for number in range(1, 40)] * 3 + [
    *("7", " 007 ", "0", "9" * 18, "4294967296"),
    *(
        None,
        "",
        "N/A",
        "7.0",
        "+7",
        "-7",
        "7\n",
        "\t7",
        "7 7",
        "9" * 19,
        "\N{FULLWIDTH DIGIT SEVEN}",
    ),
]
_EDGE_CASE_DATES = (
    *(
        "1980-01-02",
        "2000-02-29T00:00:00Z",
        "2020-01-011",
        "2024-12-31T23:59:59-12:00",
        "2025-01-01",
        "2199-01-01",
    ),
    *(None, "", "unknown", "1980-01-01T23:00:00Z", "1900-01-01", "2001-02-29"),
    *("2020-1-01", " 2020-01-01", "03/08/1999"),
)
_AMOUNTS = (
    None,
    "0",
    "-1",
    "0.01",
    "100",
    "100",
    "250.50",
    "1000",
    "1000",
    "9999999999999999.99",
)
_TYPES = (
    *[("M", "Open market")] * 6,
    *(
        ("M", None),
        ("M", "Not Applicable"),
        (None, None),
        ("", ""),
        ("m ", "Open market"),
    ),
    *(
        ("E", "\N{LATIN CAPITAL LETTER E WITH ACUTE}change"),
        ("E", "E\N{COMBINING ACUTE ACCENT}change"),
    ),
)
_CLASSES = (
    (5, "01", "House"),
    (2, None, "House"),
    (9, "03", "Flat"),
    (2**40, None, "Not Applicable"),
    (-1, "", None),
)


def add_rows(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to a table as one Parquet file. Missing columns are null."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_extract(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an extract and return its path. Omitted tables are written empty."""
    for table in TABLES:
        add_rows(folder, table, tables.get(table, ()))
    return str(folder)


def make_sale(feed_pos: int, key: int | None, **overrides) -> dict:
    """Build a raw sale record from valid defaults and any field ``overrides``."""
    return {
        "feed_pos": feed_pos,
        "sales_history_key": key,
        "property_key": 1,
        "real_estate_property_code": "007",
        "sales_type_code": "M",
        "sales_type_dsc": "Open market",
        "sale_amt": Decimal(100),
        "sale_date": "2020-05-04T00:00:00Z",
        **overrides,
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all ten tables with few distinct keys and many edge cases to force ties, duplicates and invalid rows."""
    rng = random.Random(seed)
    tables = {
        CLASSES.table: [
            dict(zip(CLASSES.fields, values, strict=True)) for values in _CLASSES
        ],
        "sale_calendar": _random_calendar(rng),
        "feed_pages": _responses(rng),
        "zone_objects": _objects(rng),
    }
    for feed, count in ((SALES, 600), (PROPERTIES, 70), (INTERIORS, 120)):
        positions = [
            -(2**63),
            -5,
            2**63 - 1,
            2**40,
            *rng.sample(range(3 * count), count - 4),
        ]
        tables[feed.table] = [
            {"feed_pos": position, **_record(rng, feed)} for position in positions
        ]
        tables[feed.updates_table] = _random_updates(rng, feed)
    return tables


def _key(rng: random.Random, count: int) -> int | None:
    return (
        rng.choice([None, -(2**63), 2**63 - 1, -5])
        if rng.random() < 0.06
        else rng.randrange(count)
    )


def _random_day(rng: random.Random) -> date:
    return date(
        rng.choice([1985, 2019, 2020, 2020, 2021, 2023, 2024, 2025]),
        rng.choice([1, 3]),
        rng.randint(1, 4),
    )


def _record(rng: random.Random, feed: Feed) -> dict:
    code = rng.choice(_CODES)
    if feed is SALES:
        amount = rng.choice(_AMOUNTS) if rng.random() < 0.5 else rng.randrange(1, 400)
        sale_date = (
            rng.choice(_EDGE_CASE_DATES)
            if rng.random() < 0.15
            else f"{_random_day(rng)}T23:00:00-05:00"
        )
        property_key = 7 if rng.random() < 0.33 else _key(rng, 45)
        values = (
            _key(rng, 900),
            property_key,
            code,
            *rng.choice(_TYPES),
            amount and Decimal(amount),
            sale_date,
        )
    elif feed is PROPERTIES:
        values = (
            7 if rng.random() < 0.05 else _key(rng, 40),
            code,
            rng.choice(["01", "03", None]),
            rng.choice(["House", "House", "House", "Flat", "FLAT", None]),
            rng.choice(EDGE_CASE_TEXT),
            rng.choice([None, -1, 0, 5_000, 2**31 - 1]),
            rng.choice(
                [
                    "1 Elm St",
                    " 1  elm st ",
                    "1\tElm St",
                    "2 Stra\N{LATIN SMALL LETTER SHARP S}e",
                    "Elm",
                    None,
                ]
            ),
            rng.choice([None, "", "4b"]),
            rng.choice(["Ashby", "ASHBY", None]),
            rng.choice(["00101", "00101", "00101", "101", None]),
        )
    elif feed is INTERIORS:
        counts = [
            rng.choice([0, 0, 1, 1, 1, 2, 2, -1, None, 2**31 - 1])
            for _ in range(1 + len(BATHROOM_COLUMNS))
        ]
        area = rng.choice([None, -1, 0, 500, 500, 600, 700, 2**31 - 1])
        values = (
            _key(rng, 100),
            code,
            800,
            counts[0],
            area,
            *counts[1:],
            rng.choice([None, "", "B"]),
            _key(rng, 3),
        )
    else:
        values = rng.choice(_CLASSES)
    return dict(zip(feed.fields, values, strict=True))


def _random_updates(rng: random.Random, feed: Feed) -> list[dict]:
    """Generate updates with redeliveries, corrections, tied timestamps, a time in New York's DST gap and duplicates."""
    timestamps = [
        datetime(2025, 1, 1, 12) + timedelta(days=days)
        for days in (-3, 0, 1, 2, 3, 8, 9)
    ]
    timestamps += [
        datetime(2025, 1, 9, 12, 0, 0, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 10, 2, 30, 0, 500),
    ]
    updates = []
    for update_id in rng.sample(range(10_000), 200):
        record = _record(rng, feed)
        if updates and rng.random() < 0.5:
            prior_update = rng.choice(updates)
            record |= {
                name: prior_update[name]
                for name in rng.choice([feed.fields, [feed.key]])
            }
        updates.append(
            {"update_id": update_id, "fetched_at": rng.choice(timestamps), **record}
        )
    updates += rng.choices(updates, k=40)
    rng.shuffle(updates)
    return updates


def _random_calendar(rng: random.Random) -> list[dict]:
    days = rng.sample(sorted({_random_day(rng) for _ in range(300)}), 40)
    rows = [
        (
            f"{int(f'{day:%Y%m%d}'):,}",
            str(day),
            day.year,
            day.month,
            day.day,
            day.weekday(),
            1,
        )
        for day in days
    ]
    rows += [
        (f"{days[0]:%Y%m%d}", str(days[1]), 1999, None, None, None, None),
        ("0,7", str(days[2]), None, 1, 1, 1, 4),
        ("1,000,000,000", "2024-03-09", 2024, 3, 9, 5, 1),
        (" 20240310", "2024-03-10", 2024, 3, 10, 6, 1),
        ("", "2024-03-11", 2024, 3, 11, 0, 1),
        ('8"\n', "2024-03-12", 2024, 3, 12, 1, 1),
        ("11", "2024-03-13 ", 2024, 3, 13, 2, 1),
        ("12", "2023-02-29", 2023, 2, 29, 2, 1),
        ("13", None, None, None, None, None, None),
        ("14", "1500-01-01", 1500, 1, 1, 0, 1),
    ]
    return [dict(zip(TABLES["sale_calendar"], row, strict=True)) for row in rows]


def _random_body(rng: random.Random, feed: Feed, count: int) -> str | None:
    records = []
    for _ in range(count):
        record = {
            source_name(name): value for name, value in _record(rng, feed).items()
        }
        if feed is SALES:
            record |= {
                "salesHistoryKey": _key(rng, 25),
                "saleAmt": rng.choice([None, 100, 100.0, 1.005, 1e30, -2]),
            }
            if rng.random() < 0.4:
                record = {
                    "salesHistoryKey": record["salesHistoryKey"],
                    "saleAmt": rng.choice([100, 100.0]),
                }
        if rng.random() < 0.3:
            record[rng.choice(list(record))] = rng.choice(
                ["12", 12, 12.5, True, [1], {"a": 1}, 2**31, 2**63]
            )
        if rng.random() < 0.2:
            record[rng.choice(["extra", 'quo"te\\', "SALEAMT"])] = record.pop(
                rng.choice(list(record))
            )
        records.append(record)
    text = json.dumps(records, ensure_ascii=rng.random() < 0.5)
    malformed = (
        None,
        "",
        text[:-1],
        text + " x",
        text + text,
        "<html>",
        '{"error": 1}',
        "[null]",
        "[{}, 1]",
        "[{}]",
    )
    return rng.choice(malformed) if rng.random() < 0.25 else text


def _responses(rng: random.Random) -> list[dict]:
    responses = []
    for scan_id in range(30):
        feed = SALES if scan_id % 2 == 0 else rng.choice(FEEDS)
        url = rng.choice(
            [f"https://register.example/{feed.endpoint}?$select=a/b?"] * 5
            + [feed.endpoint, "a/?b"]
        )
        if scan_id == 1:
            url = "no folder name: \N{HOUSE BUILDING}" * 30
        for page in rng.choices(
            range(6 if scan_id else 40), k=rng.randint(1, 9) if scan_id else 80
        ):
            responses.append(
                {
                    "scan_id": scan_id,
                    "fetched_at": datetime(2024, 12, rng.randint(30, 31), 23, 30),
                    "request_url": url,
                    "page_skip": 3 * page,
                    "page_top": 0 if scan_id == 5 else 3,
                    "http_status": rng.choice([200] * 6 + [500, None]),
                    "body": _random_body(rng, feed, rng.choice([3] * 8 + [0, 2, 4])),
                }
            )
    rng.shuffle(responses)
    return [
        {"response_id": response_id, **response}
        for response_id, response in enumerate(responses)
    ]


def _objects(rng: random.Random) -> list[dict]:
    bodies = {
        "notes.txt": "keep",
        "Landing_Zone/": "[]",
        "Working_Zone/2024-12-01/sales": _random_body(rng, SALES, 2),
        "Landing_Zone/2024-02-30/sales/1": _random_body(rng, SALES, 2),
        "landing_zone/2024-12-01/sales/1": _random_body(rng, SALES, 2),
        "Landing_Zone/2024-12-01//1": "[{}]",
        "Landing_Zone/2024-12-01/other/1": '[{"a": 1, "a": "x"}, {}]',
        "Landing_Zone/2024-09-01/sales/1": "[]",
        "Landing_Zone/2024-11-15/sales/1": "[",
        "Working_Zone/2024-11-15/sales/1": "[",
    }
    for day in ("2024-08-01", "2024-10-01", "2024-11-01", "2024-12-01"):
        for feed in FEEDS:
            for chunk in (
                "",
                "10",
                "9",
                "a/b",
                "\N{HOUSE BUILDING}",
                "\N{FULLWIDTH DIGIT SEVEN}",
            ):
                body = _random_body(rng, feed, rng.randint(0, 12))
                for zone in ("Landing_Zone", "Working_Zone"):
                    if rng.random() < 0.9:
                        stale = rng.random() < 0.2
                        bodies[f"{zone}/{day}/{feed.dataset}/{chunk}"] = (
                            _random_body(rng, feed, 3) if stale else body
                        )
    timestamps = [datetime(2024, 3, 10, 2, minute) for minute in range(60)]
    return [
        {"object_key": key, "modified_at": rng.choice(timestamps), "body": body}
        for key, body in bodies.items()
    ]
