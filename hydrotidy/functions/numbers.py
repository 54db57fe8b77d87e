"""Numeric expressions: guarded text-to-number, clamping, constant fills, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotidy.functions.text import WHITE_SPACE, strip_ws

# Plain decimal literal: optional sign, digits with an optional fraction (or a
# leading '.'), optional exponent, white space around it.  ``try_cast`` alone would also accept
# '1d', '2F', 'NaN' and 'Infinity', which feeds use as junk, not numbers.
NUMBER_PATTERN = rf"^[{WHITE_SPACE}]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[{WHITE_SPACE}]*$"


def to_number(c: Column) -> Column:
    """Text to double; anything that is not a plain decimal literal is null.

    The cast skips plain spaces itself, so only a number between other white
    space is trimmed first.
    """
    return F.when(c.rlike(NUMBER_PATTERN), F.coalesce(c.try_cast("double"), strip_ws(c).try_cast("double")))


def is_number_text(c: Column) -> Column:
    """True when the text is a plain decimal literal (after trimming)."""
    return c.rlike(NUMBER_PATTERN)


def clip(c: Column, lo: float = 0.0, hi: float = 400.0) -> Column:
    """Clamp into [lo, hi]; null stays null (``least/greatest`` would not)."""
    return F.when(c < F.lit(lo), F.lit(float(lo))).when(c > F.lit(hi), F.lit(float(hi))).otherwise(c)


def fill_constant(c: Column, value: float = 0.0) -> Column:
    """Replace null with a constant; known values are untouched."""
    return F.coalesce(c, F.lit(float(value)))


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, exact decimal ties to the even digit."""
    return F.bround(c, places)
