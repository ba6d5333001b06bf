"""Strict, non-raising parsers from raw text to typed columns.

Every parser returns NULL both for an absent value and for text it cannot
read; :func:`unparseable` tells the two apart, which is how staging routes a
row to quarantine instead of failing the whole job.  All of them are plain
Catalyst expressions (``btrim``, ``rlike``, ``try_cast``), so they stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmfunnel.schemas import DATE_SHAPE, MONEY, TIMESTAMP_SHAPE

# Characters that count as surrounding white space: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """Text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with empty text turned into NULL."""
    t = stripped(c)
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True when the raw text is NULL or exactly the empty string (no trimming)."""
    c = _col(c)
    return c.isNull() | (c == "")


# Spark's casts from text ignore surrounding white space themselves, so each
# parser is one anchored pattern (which admits exactly the white space listed
# above around the value) guarding one try_cast.  No intermediate strings are
# built per cell.
_WS = r"[ \t\n\r\f\x0B]*"
_INTEGER_TEXT = rf"^{_WS}[+-]?[0-9]+{_WS}\z"
_DIGITS_TEXT = rf"^{_WS}[0-9]+{_WS}\z"
_DECIMAL_TEXT = rf"^{_WS}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){_WS}\z"
_BLANK_TEXT = rf"^{_WS}\z"
_TIMESTAMP_TEXT = rf"^{_WS}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{_WS}\z"
_DATE_TEXT = rf"^{_WS}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_WS}\z"


def parse_long(c: Column | str) -> Column:
    """64-bit integer from text such as ``' 42 '``; NULL when blank or not an integer."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def parse_digits(c: Column | str) -> Column:
    """32-bit integer from unsigned digits with optional surrounding white space; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS_TEXT), c.try_cast("int"))


def parse_int(c: Column | str) -> Column:
    """32-bit integer from text; NULL when blank, not an integer or out of range."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def parse_timestamp(c: Column | str, *, trim: bool = True, allow_date: bool = False) -> Column:
    """Zoneless timestamp from ``yyyy-MM-dd HH:mm:ss`` text naming a real calendar moment.

    ``allow_date`` also accepts a bare ``yyyy-MM-dd`` as midnight; ``trim=False``
    rejects surrounding white space.  Impossible values (30 February, hour 24)
    give NULL.
    """
    c = _col(c)
    shape = c.rlike(_TIMESTAMP_TEXT if trim else TIMESTAMP_SHAPE)
    if allow_date:
        shape = shape | c.rlike(_DATE_TEXT if trim else DATE_SHAPE)
    return F.when(shape, c.try_cast("timestamp_ntz"))


def parse_date(c: Column | str, *, trim: bool = True) -> Column:
    """Calendar date from ``yyyy-MM-dd`` text naming a real day."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT if trim else DATE_SHAPE), c.try_cast("date"))


def parse_premium(c: Column | str) -> Column:
    """Signed decimal amount rounded half away from zero to cents, as decimal(18,2).

    A decimal comma (``849,90``), an exponent or an amount too large for the
    type gives NULL.
    """
    c = _col(c)
    exact = c.try_cast("decimal(38,18)")
    return F.when(c.rlike(_DECIMAL_TEXT), F.round(exact, 2).try_cast(MONEY))


def has_text(c: Column | str) -> Column:
    """True when the cell holds something other than white space."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(_BLANK_TEXT)


def unparseable(raw: Column | str, parsed: Column) -> Column:
    """True when the raw cell holds text (after stripping) that the parser rejected."""
    return has_text(raw) & parsed.isNull()
