"""Number parsing and formatting, and safe arithmetic that returns null instead of raising errors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_string,
    lit,
    nanvl,
    try_divide,
    when,
)

WHITE_SPACE = " \t\n\r\f\v"

# A plain cast also accepts Java literals such as 1d and 0x1p3, and incurs exception overhead on every empty field.
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite numbers unchanged and, unlike a comparison, evaluates the expression only once.
    return nanvl(number % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace; return null if invalid or non-finite."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including carriage returns."""
    return btrim(text, lit(WHITE_SPACE))


def zero_if_null(number: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(number, lit(0))


def divide_if_positive(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if ``divisor`` is positive, otherwise null."""
    return when(divisor > 0, try_divide(dividend, divisor))


def format_two_decimals(number: Column) -> Column:
    """Format with exactly two decimal places and no exponent, rounding half away from zero and preserving nulls."""
    overflow_fallback = when(number.isNotNull(), format_string("%.2f", number))
    return coalesce(number.try_cast("decimal(38,2)").cast("string"), overflow_fallback)
