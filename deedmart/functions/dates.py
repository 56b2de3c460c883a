"""Parsing and conversion of source dates. All expressions are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr, lit, month, substring, when


def date_literal(value: date) -> Column:
    """Build a date literal from its ISO string to avoid time zone shifts."""
    return lit(value.isoformat()).cast("date")


def exact_day(text: Column) -> Column:
    """Parse ``text`` strictly as a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def leading_day(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of ``text`` as a date, returning null if it is invalid.

    Time and offset are ignored, so ``1999-03-01T23:00:00-05:00`` parses as 1999-03-01.
    """
    return exact_day(substring(text, 1, 10))


def is_date_prefix_after(text: Column, cutoff: date) -> Column:
    """Check whether ``text`` starts with a valid date later than ``cutoff``.

    The string comparison is logically redundant, but it enables predicate pushdown to the Parquet scan.
    """
    return (text > cutoff.isoformat()) & (leading_day(text) > date_literal(cutoff))


def decade(year: Column) -> Column:
    """Return the first year of the decade containing ``year``."""
    return year - year % 10


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return F.year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (moment - expr("timestamp_ntz '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
