"""Tests for column expressions on malformed and edge-case inputs."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from deedmart.functions.dates import epoch_micros, exact_day, leading_day
from deedmart.functions.json_records import (
    field_kind,
    deduplicate_entries,
    record_count,
    parse_tagged_records,
)
from deedmart.functions.text import (
    endpoint_name,
    five_digit_zip,
    grouped_integer,
    parcel_number,
    reformatted_parcel_number,
    street_address,
)
from deedmart.session import create_local_df
from deedmart.sources.objects import parse_json_bodies
from tests.scaling import with_settings


def results(spark, expression, inputs, data_type="string") -> dict:
    df = create_local_df(spark, zip(inputs), f"value {data_type}")
    return dict(
        zip(
            inputs,
            (row[0] for row in df.select(expression(col("value"))).collect()),
            strict=True,
        )
    )


def test_leading_day_parses_date_prefix_without_time_zone_conversion(spark):
    expected = {
        "1999-03-01T23:00:00-05:00": date(1999, 3, 1),
        "1999-03-01T00:30:00+02:00": date(1999, 3, 1),
        "2000-02-29": date(2000, 2, 29),
        "9999-12-31x": date(9999, 12, 31),
        **dict.fromkeys(
            [
                None,
                "",
                "1900-02-29",
                "2020-13-01",
                "2020-1-1",
                "2020-1-1  ",
                "2020",
                " 2020-01-01",
            ]
        ),
        **dict.fromkeys(
            [
                "03/01/1999",
                "+2020-01-1",
                "20200-1-01",
                "2020-01-1T",
                "0000-01-01",
                "-020-01-01",
            ]
        ),
    }
    assert results(spark, leading_day, list(expected)) == expected


def test_exact_day_rejects_trailing_characters(spark):
    expected = {
        "2020-01-02": date(2020, 1, 2),
        **dict.fromkeys(["2020-01-02 ", "2020-01-02\n", "2020-01-02T00"]),
    }
    assert results(spark, exact_day, list(expected)) == expected


def test_parcel_number_parses_only_unsigned_integers(spark):
    expected = {
        "007": 7,
        "  7 ": 7,
        "0": 0,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "N/A",
                "12.0",
                "-7",
                "-0",
                "+7",
                "7\n",
                "\t7",
                "7 7",
                "1e3",
                "0" * 19,
            ]
        ),
        "\N{ARABIC-INDIC DIGIT SEVEN}": None,
    }
    assert results(spark, parcel_number, list(expected)) == expected


def test_reformatted_parcel_number_fixes_only_formatting(spark):
    expected = {
        "01-000013": 1000013,
        " 013.00 ": 13,
        **dict.fromkeys([None, "", "-", "N/A", "13.5", "13A", "1.0.0"]),
    }
    assert results(spark, reformatted_parcel_number, list(expected)) == expected


def test_five_digit_zip_pads_zeros_and_strips_suffix(spark):
    expected = {
        "101": "00101",
        " 00101-0001": "00101",
        **dict.fromkeys([None, "", "12", "123456", "00101-1", "A0101"]),
    }
    assert results(spark, five_digit_zip, list(expected)) == expected


def test_grouped_integer_strips_thousands_separators(spark):
    expected = {
        "19,800,102": 19800102,
        ",0,7,": 7,
        **dict.fromkeys([None, ",", "1,000,000,000", " 1", "1\n"]),
    }
    assert results(spark, grouped_integer, list(expected)) == expected


def test_street_address_normalizes_only_ascii_case_and_spaces(spark):
    sharp_s = "\N{LATIN SMALL LETTER SHARP S}"
    e_acute = "\N{LATIN SMALL LETTER E WITH ACUTE}"
    expected = {
        "  1   elm St ": "1 ELM ST",
        f"2\tstra{sharp_s}e {e_acute}": f"2\tSTRA{sharp_s}E {e_acute}",
    }
    assert results(spark, street_address, list(expected)) == expected


def test_endpoint_name_returns_last_path_segment(spark):
    expected = {
        "https://a.example/x/Property?$select=a/b?c": "Property",
        "Property": "Property",
        "a/?b": "",
    }
    assert results(spark, endpoint_name, list(expected)) == expected


def test_epoch_micros_ignores_session_time_zone(spark):
    expected = {
        datetime(2025, 3, 9, 2, 30, 0, 1): 1_741_487_400_000_001,
        datetime(1969, 12, 31, 23, 59, 59): -(10**6),
    }
    with with_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert results(spark, epoch_micros, list(expected), "timestamp_ntz") == expected


def test_record_count_requires_valid_json_array_of_objects(spark):
    valid_bodies = {
        "[]": 0,
        " [\n] ": 0,
        "[{}]": 1,
        '[{"a": [1]}, {"a": {"b": 1, "b": 2}}]': 2,
        '[{"_seal": [1]}]': 1,
    }
    invalid_bodies = [
        *(None, "", " ", "null", "1", '"[]"', "{}", '{"a": []}', "<html>"),
        *(
            "[",
            "[{}",
            '[{"a": 1',
            "[{}] x",
            "[{}][{}]",
            "[{}],[{}]",
            "[{}]]",
            '[],[{"_seal": "1"}]]',
        ),
        *("[null]", "[1]", "[{}, 1]", '[{}, ""]', "[[{}]]", "[{},]", '[{"a": 1,}]'),
        *(
            "[{'a': 1}]",
            "[{a: 1}]",
            '[{"a": NaN}]',
            '[{"a": 01}]',
            '[{"a": "\\q"}]',
            '[{"a": "\n"}]',
            "[/**/]",
        ),
    ]
    expected = valid_bodies | dict.fromkeys(invalid_bodies)
    assert results(spark, record_count, list(expected)) == expected


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "12": 12,
                "-2147483648": -(2**31),
                **dict.fromkeys(["2147483648", '"12"', "12.5", "true", "null"]),
            },
        ),
        (
            "bigint",
            {
                str(2**63 - 1): 2**63 - 1,
                **dict.fromkeys([str(2**63), '""', "[1]", '{"x": 1, "x": 2}']),
            },
        ),
        (
            "string",
            {
                '"a\\"\\n"': 'a"\n',
                '""': "",
                '" 1"': " 1",
                **dict.fromkeys(["12", "true", "{}", "1e400"]),
            },
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1e3": Decimal(1000),
                "9999999999999999.99": Decimal("9999999999999999.99"),
                **dict.fromkeys(["9999999999999999.995", "1e400", '"5"', "true"]),
            },
        ),
    ],
)
def test_mistyped_or_out_of_range_json_values_parse_as_null(spark, kind, expected):
    bodies = [
        (text, f'[{{"myField": 0, "MYFIELD": 1, "myField": {text}, "after": 5}}]')
        for text in expected
    ]
    df = create_local_df(spark, bodies, "text string, body string")
    parsed_rows = parse_json_bodies(
        df, {"my_field": kind, "after": "int"}, keep=["text"]
    ).collect()
    assert {row.text: row.my_field for row in parsed_rows} == expected
    assert {row.after for row in parsed_rows} == {5}


def test_string_resembling_nested_json_is_preserved(spark):
    text = 'a:[1] b: {"myField": {"myField":[]}}'
    df = create_local_df(
        spark, [(json.dumps([{"myField": text, 'x"myField': [1]}]),)], "body string"
    )
    assert (
        parse_json_bodies(df, {"my_field": "string"}, keep=[]).first().my_field == text
    )


def test_field_kind_detects_json_type_of_last_value_per_key(spark):
    body = r'[{"a": "12", "b": -1.5, "c": null, "d": {"x": "y", "x": 2}, "e": 1, "e": true, "q\"\\": "\\", "": "s"}]'
    field_types = results(
        spark,
        lambda value: transform(
            deduplicate_entries(parse_tagged_records(value)[0]), field_kind
        ),
        [body],
    )[body]
    expected = {
        "a": "text",
        "b": "number",
        "c": "null",
        "d": "other",
        "e": "other",
        'q"\\': "text",
        "": "text",
    }
    assert sorted(map(tuple, field_types)) == sorted(expected.items())
