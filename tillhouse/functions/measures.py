"""Arithmetic helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(numerator, denominator) * 100


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def to_cents(amount: Column) -> Column:
    """Convert an amount in euros to cents, rounded to the nearest integer."""
    return F.round(amount * 100).cast("bigint")
