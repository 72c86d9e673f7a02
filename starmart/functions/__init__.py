"""Column expressions: text cleaning, number parsing, calendar and banding rules."""

from starmart.functions.bands import (
    AREA_BAND_EDGES,
    area_band_code,
    area_band_label,
    band_to_number,
    repair_area,
    rooms_band,
)
from starmart.functions.calendar import (
    MONTH_NAMES,
    month_label,
    month_number,
    period_label,
    quarter_label,
    quarter_of_month,
    year_month_key,
)
from starmart.functions.formatting import format_currency, indent_caption
from starmart.functions.numbers import parse_bounded_int, parse_decimal, parse_truncated
from starmart.functions.text import clean_text, fold, strip_text

__all__ = [
    "AREA_BAND_EDGES",
    "MONTH_NAMES",
    "area_band_code",
    "area_band_label",
    "band_to_number",
    "clean_text",
    "fold",
    "format_currency",
    "indent_caption",
    "month_label",
    "month_number",
    "parse_bounded_int",
    "parse_decimal",
    "parse_truncated",
    "period_label",
    "quarter_label",
    "quarter_of_month",
    "repair_area",
    "rooms_band",
    "strip_text",
    "year_month_key",
]
