"""Boundary cases of the column expressions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    area_band_code,
    area_band_label,
    band_to_number,
    clean_text,
    format_currency,
    month_label,
    month_number,
    parse_bounded_int,
    parse_decimal,
    parse_truncated,
    period_label,
    quarter_label,
    quarter_of_month,
    repair_area,
    rooms_band,
    year_month_key,
)
from starmart.plans import ingest
from starmart.sources import tables


def _one(spark, expr, value, data_type="string"):
    df = spark.createDataFrame([(value,)], f"v {data_type}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("42,23", 42.23),
        ("1e3", 1000.0),
        ("1_000", 1000.0),
        ("  7.5\t", 7.5),
        ("-3", -3.0),
        (".5", 0.5),
        ("1.", 1.0),
        ("1,234.5", None),
        ("1 000", None),
        ("1d", None),
        ("0x1p3", None),
        ("nan", None),
        ("inf", None),
        ("1e400", None),
        ("1__0", None),
        ("_1", None),
        ("", None),
        (None, None),
        ("ask", None),
    ],
)
def test_parse_decimal(spark, text, expected):
    assert _one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize("text, expected", [("3,9", 3.0), ("-3.9", -3.0), ("2.0", 2.0), ("abc", None), ("nan", None)])
def test_parse_truncated(spark, text, expected):
    assert _one(spark, parse_truncated, text) == expected


@pytest.mark.parametrize("text, expected", [("0", 0), ("255", 255), ("-0,9", 0), ("256", None), ("-1", None), ("3,0", 3)])
def test_parse_bounded_int(spark, text, expected):
    assert _one(spark, parse_bounded_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("  Warszawa\t", "Warszawa"), ("\n", None), ("", None), ("a" * 51, "a" * 50), ("Nowa  Wieś", "Nowa  Wieś")],
)
def test_clean_text(spark, text, expected):
    assert _one(spark, clean_text, text) == expected


@pytest.mark.parametrize(
    "area, expected",
    [(1500.0, 1500.0), (1501.0, 15.01), (1999.5, 20.0), (4223.0, 42.23), (200000.0, 2000.0), (None, None), (0.0, 0.0)],
)
def test_repair_area(spark, area, expected):
    assert _one(spark, repair_area, area, "double") == expected


@pytest.mark.parametrize(
    "area, code, label",
    [(0.0, 1, "00-19"), (19.99, 1, "00-19"), (20.0, 2, "20-29"), (99.99, 9, "90-99"), (100.0, 10, "100+"), (None, None, None)],
)
def test_area_bands(spark, area, code, label):
    assert _one(spark, area_band_code, area, "double") == code
    assert _one(spark, lambda c: area_band_label(area_band_code(c)), area, "double") == label


@pytest.mark.parametrize("rooms, band", [(0, "0"), (3, "3"), (4, "4+"), (9, "4+"), (None, None)])
def test_rooms_band(spark, rooms, band):
    assert _one(spark, rooms_band, rooms, "short") == band


@pytest.mark.parametrize("band, number", [("4+", 4), ("2", 2)])
def test_band_to_number(spark, band, number):
    assert _one(spark, band_to_number, band) == number


@pytest.mark.parametrize(
    "text, number",
    [("March", 3), (" march ", 3), ("MAR", 3), ("Sept", None), ("Sep", 9), ("May", 5), ("Octobre", None), ("", None)],
)
def test_month_number(spark, text, number):
    assert _one(spark, month_number, text) == number


def test_calendar_labels(spark):
    df = spark.createDataFrame([(2022, 3), (2022, 10)], "year int, month int")
    rows = df.select(
        year_month_key(F.col("year"), F.col("month")).alias("ym"),
        period_label(month_label(F.col("month")), F.col("year")).alias("label"),
        quarter_of_month(F.col("month")).alias("q"),
        quarter_label(quarter_of_month(F.col("month")), F.col("year")).alias("ql"),
    ).collect()
    assert [tuple(r) for r in rows] == [(202203, "March 2022", 1, "Q1 2022"), (202210, "October 2022", 4, "Q4 2022")]


@pytest.mark.parametrize(
    "locale, text", [("en_US", "$1,234,567.89"), ("pl_PL", "1\u00a0234\u00a0567,89 zł"), ("de_DE", "1.234.567,89 €")]
)
def test_format_currency(spark, locale, text):
    assert _one(spark, lambda c: format_currency(c, locale), 1234567.891, "double") == text


def test_validation_compiles(spark, sf0001):
    """The JVM interprets methods of more than 8000 bytes for good, which takes many times as long."""
    validated = ingest.validate_records(tables.read_offer_rows(spark, sf0001))
    code = spark._jvm.PythonSQLUtils.explainString(validated._jdf.queryExecution(), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


@pytest.mark.parametrize("text, value", [("1_000,5", 1000.5), ("1__0", None), ("_1", None), ("1_", None), (".5e-1", 0.05), ("5.", 5.0), ("5._1", None)])
def test_digits_may_be_grouped(spark, text, value):
    assert spark.range(1).select(parse_decimal(F.lit(text))).first()[0] == value
