"""Calendar expressions for the month-grain date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text

# English month names, January first.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _month_lookup() -> Column:
    names: dict[str, int] = {}
    for number, name in enumerate(MONTH_NAMES, start=1):
        names[name.lower()] = number
        names[name[:3].lower()] = number
    pairs = []
    for key, number in names.items():
        pairs += [F.lit(key), F.lit(number)]
    return F.create_map(*pairs)


def month_number(c: Column) -> Column:
    """Month 1..12 for a full English month name or its first three letters.

    Case and outer white space are ignored; any other text gives NULL. The
    names form a constant map, so the lookup is one hash probe.
    """
    return _month_lookup()[F.lower(strip_text(c))]


def month_label(month: Column) -> Column:
    """Full English name of month 1..12; anything else gives NULL."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def year_month_key(year: Column, month: Column) -> Column:
    """Sortable month key such as 202203."""
    return (year.cast("int") * 100 + month.cast("int")).cast("int")


def quarter_of_month(month: Column) -> Column:
    """Quarter 1..4 of month 1..12."""
    return (F.floor((month.cast("int") + 2) / 3)).cast("short")


def period_label(month_name: Column, year: Column) -> Column:
    """Month caption such as ``March 2022``."""
    return F.concat_ws(" ", month_name, year.cast("string"))


def quarter_label(quarter: Column, year: Column) -> Column:
    """Quarter caption such as ``Q1 2022``."""
    return F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), year.cast("string"))
