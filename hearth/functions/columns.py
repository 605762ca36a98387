"""Column expressions shared by the jobs: parsing dirty text fields into typed values.

All of these are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_double(c: str | Column) -> Column:
    """Delete every non-digit character and read the rest as a number; empty gives null.

    This deletes the decimal point and the sign too, so '$4,512.37' becomes 451237.
    """
    digits = F.regexp_replace(col_(c), "[^0-9]", "")
    return F.when(digits != "", digits.cast("double"))


def to_double(c: str | Column) -> Column:
    """Trimmed text read as a double; unparseable gives null."""
    return F.trim(col_(c)).try_cast("double")


def to_int_via_double(c: str | Column) -> Column:
    """Text to int through a double, so '1.0' gives 1; fractions truncate toward zero."""
    return F.trim(col_(c)).try_cast("double").try_cast("int")


def comma_part(c: str | Column, n: int, sep: str = ",") -> Column:
    """The n-th (1-based) part of a delimited string, trimmed of spaces; null if absent."""
    parts = F.split(col_(c), sep)
    return F.trim(F.get(parts, n - 1))


def recode(c: str | Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Exact-value recode; unmapped values pass through (or take `default`)."""
    c = col_(c)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    fallback = c if default is None else default
    return fallback if expr is None else expr.otherwise(fallback)


def lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Value of `c` looked up in a literal map; missing keys give `default`."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), col_(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def flag(predicate: Column) -> Column:
    """0/1 indicator; a null predicate counts as 0."""
    return F.coalesce(predicate, F.lit(False)).cast("int")


def utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col_(epoch_seconds).cast("double") / 86400.0).cast("int"))
