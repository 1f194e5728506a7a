"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built from Spark's own expressions, so
it stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

__all__ = [
    "as_col",
    "upper_text",
    "normal_key",
    "normal_spaces",
    "strip_space",
    "parse_years",
    "full_name",
    "token_count",
    "is_missing",
    "utc_date",
    "utc_month",
    "hours_between",
]


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c: str | Column) -> Column:
    """Locale-independent upper case; spaces are left as they are."""
    return F.upper(as_col(c))


def strip_space(c: str | Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def normal_key(c: str | Column) -> Column:
    """Drug and code key: white space trimmed, then upper-cased."""
    return F.upper(strip_space(c))


def normal_spaces(c: str | Column) -> Column:
    """Trim, collapse inner runs of white space to one space, upper-case."""
    return F.upper(F.regexp_replace(strip_space(c), r"\s+", " "))


# Experience text: an optional first-character '=' (read as a space), white
# space, an optional sign, digits, optionally a point and digits, white space.
# Group 1 is the integer part.
YEARS_PATTERN = r"^=?\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"


def parse_years(c: str | Column) -> Column:
    """Parse experience text such as ``'= 23'``, ``'=  9 '`` or ``'23.4'`` to INT.

    One leading ``=`` counts as a space and surrounding white space is
    ignored; a signed decimal number keeps its integer part (truncated toward
    zero).  Anything else, and integer parts that do not fit INT, give NULL:
    ``' = 7'`` (the ``=`` is not the first character), ``'n/a'``, ``''`` and
    ``'= 3e1'``.  One regular-expression match per value, independent of the
    session's ANSI setting.
    """
    whole = F.regexp_extract(as_col(c), YEARS_PATTERN, 1)
    return F.when(whole != "", whole.try_cast("int"))


def full_name(*parts: str | Column, sep: str = " ") -> Column:
    """Join name parts with ``sep``, skipping NULL parts; all NULL gives ''."""
    return F.concat_ws(sep, *[as_col(p) for p in parts])


def token_count(c: str | Column, sep: str = " ") -> Column:
    """Number of pieces when splitting on ``sep``, empty pieces included.

    That is the number of separators plus one: '' gives 1, a doubled or
    trailing separator adds one, NULL gives NULL.
    """
    return F.array_size(F.split(as_col(c), _regex_literal(sep), -1)).cast("int")


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def is_missing(c: str | Column, data_type=None) -> Column:
    """NULL, or NaN for floating-point columns; text is never NaN."""
    col = as_col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(c)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))) / F.lit(3_600_000_000.0)
