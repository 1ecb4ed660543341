"""Scalar functions usable inside policy expressions, as Column helpers.

Positions are zero-based where policy authors expect it (``char_at``,
``substr``); comparisons return -1, 0 or 1; regular expressions match the
whole value unless named ``*_find``.  Null input gives null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_at(c: Column, i: int) -> Column:
    """The character at zero-based position ``i``."""
    return F.substring(c, i + 1, 1)


def substr(c: Column, start: int, length: int | None = None) -> Column:
    """Zero-based substring; to the end when no length is given."""
    return F.substring(c, start + 1, length if length is not None else 2 ** 31 - 1)


def strcmp(a: Column, b: Column) -> Column:
    """Three-way comparison: -1, 0 or 1."""
    return F.when(a < b, -1).when(a > b, 1).when(a == b, 0)


def regexp(c: Column, pattern: str) -> Column:
    """True when the pattern matches the whole value."""
    return F.regexp_like(c, F.lit("^(?:" + pattern + ")$"))


def replace_all(c: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(c, pattern, replacement)


def replace_first(c: Column, pattern: str, replacement: str) -> Column:
    """Replace the first match only; ``$1`` is the first group of ``pattern``."""
    moved = re.sub(r"\$(\d)", lambda group: f"${int(group[1]) + 1}", replacement)
    return F.regexp_replace(c, r"\A([\s\S]*?)(?:" + pattern + ")", "$1" + moved)


def to_hex(c: Column) -> Column:
    return F.lower(F.hex(c))


def from_hex(c: Column) -> Column:
    return F.decode(F.unhex(c), "UTF-8")


def equals_ignore_case(a: Column, b: Column) -> Column:
    return F.lower(a) == F.lower(b)


def regexp_ignore_case(c: Column, pattern: str) -> Column:
    return F.regexp_like(c, F.lit("(?i)^(?:" + pattern + ")$"))


def convert(c: Column, type_name: str) -> Column:
    """Cast that yields null instead of failing."""
    return c.try_cast(type_name)


def human_to_millis(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[,SSS]' (UTC) to epoch milliseconds."""
    with_ms = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ss,SSSZ"))
    plain = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.unix_millis(F.coalesce(with_ms, plain))


def millis_to_human(c: Column) -> Column:
    """Epoch milliseconds to 'yyyy-MM-dd HH:mm:ss,SSS' in the session zone (UTC)."""
    return F.date_format(F.timestamp_millis(c), "yyyy-MM-dd HH:mm:ss,SSS")


def floor_to_period(millis: Column, period_ms: int) -> Column:
    """Start of the epoch-aligned period holding the time."""
    return millis - F.pmod(millis, F.lit(period_ms))
