"""Strict parsing of bodies expected to contain a single JSON array of flat records.

By default, ``from_json`` is too permissive for raw data: it ignores trailing content, accepts a single object
as an array, and coerces numbers to strings and strings to decimals. These expressions validate the entire body
and accept a value only if it has the declared JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from deedmart.feeds import source_name

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def record_count(body: Column) -> Column:
    """Return the array length if the entire body is a JSON array of objects, otherwise null.

    The body is parsed as the first of two arrays. The second is a sentinel containing the body's hash, which
    is parsed as the second and last element only if the body has no trailing content after its array.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped_body = concat(lit("["), body, lit(',[{"_seal":"'), sentinel, lit('"}]]'))
    parsed = from_json(
        wrapped_body, "array<array<struct<_seal:string>>>", STRICT_JSON_OPTIONS
    )

    def count_if_valid(arrays: Column) -> Column:
        records = get(arrays, 0)
        is_fully_parsed = (size(arrays) == 2) & (
            get(get(arrays, 1), 0)["_seal"] == sentinel
        )
        return when(
            is_fully_parsed & forall(records, isnotnull), size(records).cast("bigint")
        )

    # Binding the parsed value to a lambda keeps the optimizer from repeating the parse for each use.
    return transform(array(parsed), count_if_valid)[0]


def parse_raw_records(body: Column, fields: Mapping[str, str]) -> Column:
    """Parse a valid body into records, reading each declared field as a variant to preserve its JSON type.

    An array or object in a declared field is first moved to a field with an empty name. It matches no declared type,
    and Spark could fail to read it as a variant, which would leave an earlier value of the field in place.
    """
    names = [source_name(name) for name in fields]
    nested_key_pattern = rf'("(?:{"|".join(names)})"\s*+:)(?=\s*+[\[{{])'
    fields_ddl = ", ".join(f"{name}: variant" for name in names)
    return from_json(
        regexp_replace(body, nested_key_pattern, '$1null,"":'),
        f"array<struct<{fields_ddl}>>",
        STRICT_JSON_OPTIONS,
    )


def extract_typed_field(record: Column, name: str, data_type: str) -> Column:
    """Extract a raw record's field as ``data_type``, or null if it is absent, of the wrong JSON type or out of range."""
    value = record[source_name(name)]
    json_type = schema_of_variant(value)
    if data_type == "string":
        type_matches = json_type == "STRING"
    elif data_type in ("int", "bigint"):
        type_matches = json_type == "BIGINT"
    elif data_type.startswith("decimal"):
        type_matches = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith(
            "DECIMAL"
        )
    else:
        raise ValueError(f"field {name} has type {data_type}, which has no JSON form")
    return when(type_matches, value.try_cast(data_type)).alias(name)


def parse_tagged_records(body: Column) -> Column:
    """Parse a valid body with an unknown schema into an array of maps from field name to JSON text.

    Every JSON string, including field names, is prefixed with ``s`` to distinguish ``"12"`` from ``12``
    after parsing. Read the maps with :func:`deduplicate_entries` and :func:`field_kind`.
    """
    normalized = body
    for char in ("\\", '"'):
        normalized = replace(normalized, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}"))
    return from_json(
        regexp_replace(normalized, '"([^"]*)"', '"s$1"'),
        "array<map<string,string>>",
        STRICT_JSON_OPTIONS,
    )


def deduplicate_entries(record: Column) -> Column:
    """Return the entries of a tagged record, keeping only the last occurrence of each key."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def field_kind(entry: Column) -> Column:
    """Return a struct of a tagged entry's ``field_name`` and JSON type (``kind``): null, number, text or other."""
    first_char = substring(entry["value"], 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "text")
        .when(first_char.between("0", "9") | (first_char == "-"), "number")
        .otherwise("other")
    )
    return struct(
        substr(entry["key"], lit(2)).alias("field_name"), json_type.alias("kind")
    )
