"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: space, tab, line feed,
# carriage return, vertical tab and form feed.
OUTER_WHITESPACE = " \t\n\r\x0b\x0c"


def strip_text(c: Column) -> Column:
    """Remove outer white space; NULL stays NULL."""
    return F.btrim(c, F.lit(OUTER_WHITESPACE))


def cut_text(c: Column, width: int = 50) -> Column:
    """The first ``width`` characters; NULL for an empty text."""
    return F.when(c != "", F.substring(c, 1, width))


def clean_text(c: Column, width: int = 50) -> Column:
    """Strip, keep the first ``width`` characters, and turn empty text into NULL."""
    return cut_text(strip_text(c), width)


def fold(c: Column) -> Column:
    """Case-folded comparison key: equal for spellings that differ only in case.

    Accents and Polish letters are kept, so ``Łódź`` and ``Lodz`` stay apart.
    """
    return F.lower(c)
