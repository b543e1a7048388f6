"""Aggregation and arithmetic helpers shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def root_mean_square(error: Column) -> Column:
    """Compute the root mean square of ``error`` over a group."""
    return sqrt(avg(F.pow(error, 2)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, rounding up."""
    return integer_divide(dividend + (divisor - 1), divisor)


def to_exact_decimal(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that sums and products stay exact beyond 64 bits."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(38,0)")
