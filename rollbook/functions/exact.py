"""Ratios, means and regression sums in integer arithmetic.

Floating-point sums depend on row order, so a mean such as 38.675 can round either way. Integer
arithmetic is deterministic across runs and partitionings.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def to_hundredths(value: str) -> str:
    """Return SQL converting a scale-2 decimal to BIGINT hundredths for fast, overflow-safe sums."""
    return f"CAST(({value}) * 100 AS BIGINT)"


def decimal_literal(value: Decimal | float | str) -> Column:
    """Return an exact decimal literal, avoiding floating-point approximation of thresholds."""
    return lit(Decimal(str(value)))


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Divide two integers and return a decimal(5, places), rounding half away from zero.

    The result is null if the denominator is 0 or the quotient overflows that precision.
    """
    return _divide_to_decimal(
        f"CAST({numerator} AS BIGINT) * {10**places}", denominator, places
    )


def mean_of_hundredths(total: str, count: str) -> Column:
    """A decimal(5,2) mean from a sum of `hundredths` and a count; null if the count is 0."""
    return _divide_to_decimal(total, count, places=2)


def rounded_mean(value: str) -> Column:
    """Aggregate: the decimal(5,2) mean of the non-null values of a two-place decimal."""
    return mean_of_hundredths(f"sum({to_hundredths(value)})", f"count({value})")


def scaled_covariance(x: str, y: str, weight: str = "1") -> Column:
    """Aggregate two integer columns into n * sum(x * y) - sum(x) * sum(y), as a double.

    This is n squared times their covariance. It is computed exactly, so `scaled_covariance(x, x)`
    is 0 only if all x are equal. `weight` is the number of observations each row represents.
    """
    weight_sql = f"CAST({weight} AS DECIMAL(19, 0))"
    product_term = (
        f"sum({weight_sql}) * sum({weight_sql} * (CAST({x} AS BIGINT) * {y}))"
    )
    return expr(
        f"CAST({product_term} - sum({weight_sql} * {x}) * sum({weight_sql} * {y}) AS DOUBLE)"
    )


def _divide_to_decimal(dividend: str, divisor: str, places: int) -> Column:
    """Divide a fixed-point integer in units of 10**-places, rounding to the nearest unit."""
    dividend = f"({dividend})"
    divisor = f"CAST({divisor} AS BIGINT)"
    rounding_offset = f"IF({dividend} < 0, -abs({divisor}), abs({divisor}))"
    quotient = f"(2 * {dividend} + {rounding_offset}) DIV nullif(2 * {divisor}, 0)"
    return expr(
        f"try_cast(({quotient}) * {Decimal(1).scaleb(-places)} AS DECIMAL(5, {places}))"
    )
