"""Numeric helpers: NaN handling, ordering keys, strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_value(c) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(is_value(c), c)


def zero_if_missing(c) -> Column:
    """NULL or NaN counts as 0."""
    c = _col(c)
    return F.when(is_value(c), c).otherwise(F.lit(0.0))


def rank_key(c) -> Column:
    """Orderable key in which NULL and NaN rank below every real value."""
    c = _col(c)
    ok = is_value(c)
    return F.struct(ok.alias("ok"), F.when(ok, c).otherwise(F.lit(0.0)).alias("v"))


def rank_key_text(c) -> Column:
    """Orderable key for text in which NULL ranks lowest."""
    c = _col(c)
    return F.struct(c.isNotNull().alias("ok"), F.coalesce(c, F.lit("")).alias("v"))


def parse_number(text) -> Column:
    """A double from text that is a plain number; anything else gives NULL.

    ``try_cast`` alone accepts forms such as 'NaN' or '1d', so the text is
    checked against a numeric pattern first.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
