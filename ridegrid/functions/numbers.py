"""Numeric validation and comparison helpers for dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"{value} > double('-Infinity') AND {value} < double('Infinity')")


def is_positive_finite(value: str) -> Column:
    """Check that a value is finite and greater than zero."""
    return F.expr(f"{value} > 0 AND {value} < double('Infinity')")


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Return a sort key that orders positive integer fractions exactly.

    Means over billions of trips can differ by less than double precision. The key uses long
    division to 36 decimal places, which distinguishes all fractions with denominators up to 10^18.
    """
    scale = "1000000000000000000BD"
    scaled_rem1 = f"({numerator} % {denominator} * {scale})"
    scaled_rem2 = f"({scaled_rem1} % {denominator} * {scale})"
    quotients = (
        f"{part} DIV {denominator}" for part in (numerator, scaled_rem1, scaled_rem2)
    )
    return F.expr(f"array({', '.join(quotients)})")
