"""Numeric parsing of cell text and arithmetic helpers. Non-numeric values become null."""

from collections.abc import Iterable
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_number,
    lit,
    replace,
    rint,
    try_divide,
    when,
)

_NUMBER_PATTERN_TEMPLATE = (
    r"\A\s*+[+-]?(?:{whole}(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
)
_PLAIN_NUMBER_PATTERN = _NUMBER_PATTERN_TEMPLATE.format(whole=r"\d++")
_GROUPED_NUMBER_PATTERN = _NUMBER_PATTERN_TEMPLATE.format(whole=r"\d++(?:,\d++)*+")

# Upper bound on the floating-point error in a sum of doubles that should be zero.
ZERO_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite, using a predicate that can be pushed down to Parquet."""
    return (value > -inf) & (value < inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, and normalize -0.0 to 0.0."""
    return when(F.abs(value) < inf, value + 0.0)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Apply :func:`finite_or_null` to every double column."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def parse_number(cell: Column) -> Column:
    """Parse a finite ASCII decimal. A plain cast would also accept ``1d``, ``0x1p3`` and ``NaN``."""
    return when(
        cell.rlike(_PLAIN_NUMBER_PATTERN), finite_or_null(cell.try_cast("double"))
    )


def parse_numbers(
    df: DataFrame, columns: Iterable[str], grouped: bool = False
) -> DataFrame:
    """Parse ``columns`` like :func:`parse_number`. If ``grouped``, allow comma separators in the integer part.

    Overflow is handled in a second projection so that each cell is cast only once.
    """

    def parse_cell(cell: Column) -> Column:
        pattern, digits = (
            (_GROUPED_NUMBER_PATTERN, replace(cell, lit(",")))
            if grouped
            else (_PLAIN_NUMBER_PATTERN, cell)
        )
        return when(cell.rlike(pattern), digits.try_cast("double"))

    return nullify_non_finite(
        df.withColumns({name: parse_cell(col(name)) for name in columns})
    )


def parse_money(cell: Column) -> Column:
    """Parse a currency amount such as ``$1,250,000``."""
    return parse_number(replace(replace(cell, lit("$")), lit(",")))


def two_point_pct(fg: Column, fga: Column, fg3: Column, fg3a: Column) -> Column:
    """Return the fraction of two-point shots made, or null if there were no attempts."""
    return finite_or_null(try_divide(fg - fg3, fga - fg3a))


def round_half_even(value: Column, digits: int) -> Column:
    """Scale, round half to even and scale back. ``round`` and ``bround`` give different results on ties."""
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def rank_percentile(rank: Column, population_size: Column) -> Column:
    """Return the percentage of the population ranked at or below ``rank``, rounded to one decimal place.

    ``format_number`` is the only built-in that applies half-even rounding to the exact binary value.
    """
    return format_number((1 - (rank - 1) / population_size) * 100, 1).cast("double")


def snap_to_zero(value: Column) -> Column:
    """Set values within ``ZERO_TOLERANCE`` of zero to 0.0, so that row order cannot change the sign of a sum."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def total(column: str) -> Column:
    """Sum a double column, removing floating-point noise around zero."""
    return snap_to_zero(F.sum(column))
