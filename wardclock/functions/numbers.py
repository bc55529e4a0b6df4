"""Numeric helpers, including parsing that guards against NaN, infinity and cast errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    regexp_extract,
    signum,
    try_divide,
    when,
)

from wardclock.functions.columns import ColumnOrName, as_column
from wardclock.functions.text import matches, replace

_UNSIGNED_DECIMAL = r"\d++\.?\d*"
_PADDED_DECIMAL = (
    r"\A(?U:\s*+)([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)(?U:\s*+)\z"
)


def remove_percent_signs(text: ColumnOrName) -> Column:
    """Remove every '%' from the text."""
    return replace(text, "%", "")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal with optional sign, exponent and padding as a double; return null for other input.

    A plain cast would also accept '1d', 'nan' and '0x1p3'. Adding zero normalises -0.0 to 0.0.
    An overflow such as '1e400' yields infinity, which fails the range check in `parse_decimal_in_range`.
    """
    text = as_column(text)
    numeric_text = when(matches(text, _UNSIGNED_DECIMAL), text).otherwise(
        regexp_extract(text, _PADDED_DECIMAL, 1)
    )
    return numeric_text.try_cast("double") + 0.0


def parse_decimal_in_range(text: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Parse text with `parse_decimal`, returning null for values outside the inclusive bounds."""
    value = parse_decimal(text)
    return when(value.between(*bounds), value)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def decompose_double(value: ColumnOrName) -> tuple[Column, Column]:
    """Factor a double exactly into a power-of-two scale and an integer mantissa below 2 ** 62."""
    scale = F.pow(2.0, floor(clamp(log2(F.abs(value)) - 60, -1074, 1024)))
    return scale, nanvl(as_column(value) / scale, signum(value)).cast("bigint")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)
