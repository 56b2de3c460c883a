"""Column expressions for sums and ratios of monetary amounts and counts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid the precision loss of decimal division. Return null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def positive(col_name: str) -> Column:
    """Return the column's value if it is greater than zero, otherwise null."""
    return when(col(col_name) > 0, col(col_name))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum integer columns row-wise as a bigint. Return null if any value is null, or 0 if there are no columns."""
    return reduce(add, columns, lit(0).cast("bigint"))
