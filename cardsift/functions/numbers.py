"""Numeric helpers that return null or zero for undefined results, never an error or NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    expr,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)

Numbers = int | float | None | Sequence["Numbers"]


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs(`{column}`) < double('inf'), `{column}`, null)")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all of the columns are non-null.

    ``dropna`` is equivalent but uses a single predicate over all columns, from which the optimizer infers a
    constraint for every combination of their aliases; with 33 columns it runs out of memory.
    """
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does; ``bround`` rounds the decimal representation."""
    return rint(value * 10**decimals) / 10**decimals


def power_of_two_floor(column: str) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return expr(f"shiftleft(1L, length(bin(`{column}`)) - 1)")


def format_decimal(column: str) -> Column:
    """Format a number with up to six decimals and no exponent or trailing zeros, e.g. 406, 12.5, -0.4."""
    fixed_point = f"string(try_cast(`{column}` AS decimal(38, 6)))"
    overflow_fallback = (
        f"if(`{column}` IS NULL, null, format_string('%.6f', `{column}`))"
    )
    return expr(
        f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM coalesce({fixed_point}, {overflow_fallback})))"
    )


def pearson(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation aggregate for two non-null columns; null if either is constant."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(both_vary, try_divide(covar_pop(x_col, y_col), stddev_product))


def sql_literal(value: Numbers) -> str:
    """Render a long, a double or a nested array of them as SQL; ``None`` becomes a null double."""
    if value is None:
        return "double(null)"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"array({', '.join(map(sql_literal, value))})"


def literal(value: Numbers) -> Column:
    """Build a literal column like ``lit``, but with a single JVM call regardless of the number of elements."""
    return expr(sql_literal(value))
