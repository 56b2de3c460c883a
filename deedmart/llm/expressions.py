"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Uses a scan that doubles its stride each pass, since appending to an array in ``aggregate`` takes quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return bind_once(numbers.cast("array<int>"), scan)
