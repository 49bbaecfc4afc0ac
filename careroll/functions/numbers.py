"""Numeric parsing and ratio expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careroll.functions.columns import ColumnOrName
from careroll.functions.text import matches_fully, strip

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def exact_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return ``exact_percent`` rounded half up to ``scale`` decimal places."""
    return F.round(exact_percent(numerator, denominator), scale)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``floor(a / b)``, this is exact for all 64-bit values."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity``, returning null for any other input.

    A plain cast would also accept Java literals and parse a value with a unit, like ``12d``, as 12.
    """
    trimmed = strip(text)
    is_number = matches_fully(trimmed, f"{DECIMAL_NUMBER}|[+-]?(?:NaN|Infinity)")
    return F.when(is_number, trimmed.try_cast(data_type))


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse an unsigned decimal as a double, returning null for signs, exponents or separators."""
    trimmed = F.trim(text)
    return F.when(
        matches_fully(trimmed, r"[0-9]+(?:\.[0-9]+)?"), trimmed.try_cast("double")
    )


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Rescale ``[min_value, max_value]`` to [0, 1], returning 0 if the bounds are equal."""
    return F.coalesce(
        F.try_divide(value - min_value, max_value - min_value), F.lit(0.0)
    )
