"""Numeric helpers that handle nulls, NaN, infinities and zero divisors in sensor data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# A spread or magnitude below this is treated as floating-point noise.
EPSILON = 1e-9


def is_finite(col_name: str = "value") -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(col_name) < float("inf")


def finite_or_null(col_name: str = "value") -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(col_name), col(col_name))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return try_divide(dividend, when(divisor > 0, divisor))


def zero_if_null(column: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))
