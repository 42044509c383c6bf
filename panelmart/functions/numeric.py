"""Rounding and lenient number coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric text: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def r2(col: Column | str) -> Column:
    """Round a double to two places as round(x * 100) / 100, halves away from zero.

    Spark's round goes through decimal text for each double, so the nearest whole number comes
    from rint, which differs on halves only. Adding 0.0 turns -0.0 into 0.0, as round does.
    """
    x = _c(col) * 100
    nearest = F.rint(x)
    return F.when(F.abs(x - nearest) == 0.5, x + F.signum(x) * 0.5).otherwise(nearest + 0.0) / 100


def round_even(col: Column | str) -> Column:
    """Round to a whole number with halves going to the even neighbour."""
    return F.bround(_c(col), 0)


def is_number_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number; null text gives false."""
    return F.coalesce(_c(col).rlike(NUMBER_PATTERN), F.lit(False))


def coerce_number(col: Column | str) -> Column:
    """Text to double; anything but a plain decimal number (NaN, 1,234, 1d, x) becomes null."""
    c = _c(col)
    return F.when(is_number_text(c), c.try_cast("double"))


def is_missing_double(col: Column | str) -> Column:
    """Null or NaN, the two ways a measure can be missing."""
    c = _c(col)
    return c.isNull() | F.isnan(c)
