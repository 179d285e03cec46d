"""Lenient text parsers: a value that does not have the expected shape becomes NULL.

Each parser first checks the text against a strict pattern and only then casts with
``try_cast``, so the result never depends on ANSI mode or on the cast's own leniency
(Spark's cast trims spaces and accepts a bare year as a timestamp, for example).
``\\z`` anchors the end: ``$`` would also match before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, nothing else ("01" is 1; " 2" and "1.0" are not integers).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Optional minus, digits, optional fraction ("7.5", "-5.00"; not "1e3", "12,50", " 42.10 ").
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The leading digits of a money text up to two decimals, so extra digits are cut, not rounded.
MONEY_TWO_DECIMALS = r"^(-?[0-9]+(\.[0-9]{1,2})?)"
# A calendar date, optionally followed by a space or "T" and a time of day.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text of optional sign and digits as a 32-bit integer; anything else, or overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_money(c: Column | str, scale: str = "decimal(18,2)") -> Column:
    """Plain decimal text as money, cut (not rounded) to two decimals; anything else is NULL."""
    c = _col(c)
    return F.when(
        c.rlike(MONEY_PATTERN), F.regexp_extract(c, MONEY_TWO_DECIMALS, 1).try_cast(scale)
    )


def parse_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD[ |T]HH:MM:SS' or a bare date as a zone-less timestamp; impossible dates are NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces at both ends; an empty result becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalise_state(c: Column | str) -> Column:
    """State codes trimmed and upper-cased ('sp' and ' SP' are 'SP'); blank is NULL."""
    return F.upper(blank_to_null(c))


def round_half_up(c: Column, digits: int = 2, scale: str = "decimal(28,2)") -> Column:
    """Round half up (away from zero for .5) to `digits` decimals and fix the result type."""
    return F.round(c, digits).cast(scale)
