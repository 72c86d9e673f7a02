"""Display formatting: indented captions and currency text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def indent_caption(caption: Column, level: Column, width: int = 3) -> Column:
    """Caption indented by ``width`` spaces per level."""
    return F.concat(F.repeat(F.lit(" "), level * width), caption)


@dataclass(frozen=True)
class CurrencyStyle:
    """Digit grouping, decimal mark and symbol placement of one locale."""

    group: str
    decimal: str
    symbol: str
    prefix: bool


# Currency display conventions per locale (Polish groups digits with a no-break space).
CURRENCY_STYLES = {
    "en_US": CurrencyStyle(group=",", decimal=".", symbol="$", prefix=True),
    "en_GB": CurrencyStyle(group=",", decimal=".", symbol="£", prefix=True),
    "pl_PL": CurrencyStyle(group="\u00a0", decimal=",", symbol="zł", prefix=False),
    "de_DE": CurrencyStyle(group=".", decimal=",", symbol="€", prefix=False),
}


def format_currency(value: Column, locale: str = "en_US") -> Column:
    """Currency text with two decimals, e.g. ``$1,234.50`` or ``1 234,50 zł``."""
    style = CURRENCY_STYLES[locale]
    # format_number writes ',' groups and a '.' decimal mark; swap both in one pass.
    digits = F.translate(F.format_number(F.round(value, 2), 2), ",.", style.group + style.decimal)
    if style.prefix:
        return F.concat(F.lit(style.symbol), digits)
    return F.concat(digits, F.lit(" " + style.symbol))
