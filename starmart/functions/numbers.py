"""Number parsing for raw text fields.

A field is stripped, every comma becomes a dot, and only a finite decimal number
with optional sign, fraction and exponent is accepted; ``_`` may separate digits.
Anything else is NULL. Validation is a regular expression and a cast, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text

# A number is matched without ever going back: no digit or "_" can follow a whole group of digits.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
DECIMAL_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"


def with_dots(c: Column) -> Column:
    """The text with every comma turned into a dot."""
    return F.replace(c, F.lit(","), F.lit("."))


def decimal_text(c: Column) -> Column:
    """Stripped text with every comma turned into a dot."""
    return with_dots(strip_text(c))


def decimal_from_text(text: Column) -> Column:
    """The number a :func:`decimal_text` spells, as a double; NULL unless it is well-formed."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.replace(text, F.lit("_"), F.lit("")).try_cast("double"))


def finite(value: Column) -> Column:
    """The value, or NULL when it is infinite."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncate(value: Column) -> Column:
    """Truncate a double toward zero, keeping it a double."""
    return F.when(value >= 0, F.floor(value).cast("double")).otherwise(F.ceil(value).cast("double"))


def parse_decimal(c: Column) -> Column:
    """Parse a decimal-comma or decimal-point number as a finite double, else NULL."""
    return finite(decimal_from_text(decimal_text(c)))


def parse_truncated(c: Column) -> Column:
    """Parse as :func:`parse_decimal` and truncate toward zero, as a double.

    The result stays a double so that range checks can run before any narrowing
    cast; ``3,9`` gives 3.0 and ``-3.9`` gives -3.0.
    """
    return truncate(parse_decimal(c))


def fits(value: Column, low: int, high: int) -> Column:
    """True when a truncated double lies within ``low..high``."""
    return value.between(F.lit(float(low)), F.lit(float(high)))


def parse_bounded_int(c: Column, low: int = 0, high: int = 255, data_type: str = "short") -> Column:
    """Parse, truncate, and give NULL outside ``low..high``; ``-0,9`` gives 0."""
    value = parse_truncated(c)
    return F.when(fits(value, low, high), value.cast(data_type))
