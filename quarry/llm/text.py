"""Words, lines and bounded slices of documents, shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text or one without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, _SPACE_RUN)))


def count_spaces(text: Column) -> Column:
    """How many white-space characters a text holds."""
    rest = text
    for c in SPACES:
        rest = F.replace(rest, F.lit(c))
    return F.length(text) - F.length(rest)


def slices(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive (start, end) ranges of about ``limit`` in total size; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
