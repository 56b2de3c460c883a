"""Parsing and normalization of string codes, keys, addresses and names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    when,
)


def parcel_number(code: Column) -> Column:
    """Parse a parcel code as an integer (``' 007'`` is 7). Return null unless it is 1-18 digits after trimming spaces."""
    return when(code.rlike(r"\A *[0-9]{1,18} *\z"), code.try_cast("bigint"))


def grouped_integer(text: Column) -> Column:
    """Parse an integer with thousands separators (``'19,800,102'``). Return null unless it is 1-9 digits without them."""
    digits = replace(text, lit(","))
    return when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))


def street_address(text: Column) -> Column:
    """Normalize an address: uppercase ASCII letters, collapse repeated spaces and trim."""
    return trim(
        regexp_replace(translate(text, ascii_lowercase, ascii_uppercase), " {2,}", " ")
    )


def endpoint_name(url: Column) -> Column:
    """Extract the last path segment of a URL, excluding the query string."""
    return substring_index(substring_index(url, "?", 1), "/", -1)


def reformatted_parcel_number(code: Column) -> Column:
    """Parse a parcel code after stripping hyphens, spaces and a trailing ``.0``. Return null if it is invalid."""
    return parcel_number(regexp_replace(code, r"\.0+ *\z|[ -]", ""))


def five_digit_zip(text: Column) -> Column:
    """Zero-pad a ZIP code to five digits and drop any ZIP+4 suffix. Return null if it is malformed."""
    digits = regexp_extract(text, r"\A *([0-9]{3,5})(-[0-9]{4})? *\z", 1)
    return when(digits != "", lpad(digits, 5, "0"))
