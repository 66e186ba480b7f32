"""Column expressions that turn raw text into typed values.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; unreadable input gives null instead of failing the job (ANSI-safe
``try_`` functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading ISO date, optionally followed by 'T' or a space and a time of day.
ISO_DATE_PREFIX = r"^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def iso_date(c: Column) -> Column:
    """Text to DATE: trimmed ``yyyy-MM-dd``, optionally with a time that is ignored.

    Other shapes, empty text and impossible days give null.
    """
    day = F.regexp_extract(strip_ws(c), ISO_DATE_PREFIX, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def iso_instant(c: Column) -> Column:
    """ISO-8601 text with a zone offset ('Z', '+01:00', ...) to a TIMESTAMP instant."""
    return c.try_cast("timestamp")


def percent_text(c: Column) -> Column:
    """Percentage text to a number: '12.34%', ' 12.3 %' and '12,34%' read as 12.34 and 12.3.

    White space is removed, a decimal comma becomes a point and one trailing
    '%' is dropped; empty text, 'n/a' and other text give null.
    """
    s = F.regexp_replace(F.regexp_replace(c, r"\s", ""), ",", ".")
    s = F.regexp_replace(s, "%$", "")
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), s.try_cast("double"))


def number_text(c: Column) -> Column:
    """Trimmed text read as a double; empty or unreadable text gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))


def digits_int(c: Column) -> Column:
    """Text that is only digits read as an INT; anything else gives null."""
    return F.when(c.rlike(r"^\d+$"), c.try_cast("int"))


def email_key(c: Column) -> Column:
    """Normal form of an e-mail address for matching: trimmed and lower-cased."""
    return F.lower(strip_ws(c))
