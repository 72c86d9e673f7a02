"""Fixed schemas of the raw records, the typed staging table and the star."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen listing fields of a snapshot file, in file order.
LISTING_FIELDS = (
    "price",
    "price_per_meter",
    "offer_type",
    "floor",
    "area",
    "rooms",
    "offer_type_of_building",
    "market",
    "city_name",
    "voivodeship",
    "month",
    "year",
    "population",
    "longitude",
    "latitude",
)

# Fields a record must carry for the import to accept it.
REQUIRED_FIELDS = (
    "price",
    "price_per_meter",
    "rooms",
    "year",
    "population",
    "longitude",
    "latitude",
    "offer_type",
    "market",
    "city_name",
    "voivodeship",
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("price", T.DoubleType(), False),
        T.StructField("price_per_meter", T.DoubleType(), False),
        T.StructField("offer_type", T.StringType(), False),
        T.StructField("floor", T.ShortType(), True),
        T.StructField("area", T.DoubleType(), True),
        T.StructField("rooms", T.ShortType(), False),
        T.StructField("offer_type_of_building", T.StringType(), True),
        T.StructField("market", T.StringType(), False),
        T.StructField("city_name", T.StringType(), False),
        T.StructField("voivodeship", T.StringType(), False),
        T.StructField("month", T.StringType(), False),
        T.StructField("year", T.ShortType(), False),
        T.StructField("population", T.IntegerType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("latitude", T.DoubleType(), False),
    ]
)

STAGING_TEXT_WIDTH = 50

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("record_number", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        *[T.StructField(name, T.StringType(), True) for name in LISTING_FIELDS],
    ]
)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Star tables. Nullable columns are the ones the warehouse allows to be unknown.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_market": _schema(("market_key", T.IntegerType(), False), ("market_label", T.StringType(), False)),
    "dim_offer": _schema(("offer_key", T.IntegerType(), False), ("offer_type", T.StringType(), False)),
    "dim_property": _schema(
        ("property_key", T.IntegerType(), False),
        ("property_type", T.StringType(), True),
        ("floor", T.ShortType(), True),
        ("area_category", T.StringType(), True),
        ("area_code", T.IntegerType(), True),
        ("rooms_category", T.StringType(), False),
    ),
    "dim_date": _schema(
        ("date_key", T.IntegerType(), False),
        ("label", T.StringType(), False),
        ("year_month", T.IntegerType(), False),
        ("year", T.IntegerType(), False),
        ("month", T.IntegerType(), False),
        ("month_label", T.StringType(), False),
        ("quarter", T.ShortType(), False),
        ("quarter_label", T.StringType(), True),
    ),
    "dim_location": _schema(
        ("location_key", T.IntegerType(), False),
        ("country", T.StringType(), True),
        ("city", T.StringType(), False),
        ("region", T.StringType(), False),
        ("longitude", T.DoubleType(), False),
        ("latitude", T.DoubleType(), False),
        ("population", T.IntegerType(), False),
        ("status_code", T.IntegerType(), True),
        ("status_label", T.StringType(), False),
    ),
    "fact_offer_snapshot": _schema(
        ("offer_key", T.IntegerType(), False),
        ("market_key", T.IntegerType(), False),
        ("date_key", T.IntegerType(), False),
        ("location_key", T.IntegerType(), False),
        ("property_key", T.IntegerType(), False),
        ("area", T.DoubleType(), True),
        ("price", T.DoubleType(), False),
    ),
}

DIMENSION_TABLES = ("dim_market", "dim_offer", "dim_property", "dim_date", "dim_location")
STAR_TABLES = (*DIMENSION_TABLES, "fact_offer_snapshot")

# What tells the members of a dimension apart. The other columns follow from these or describe the member.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "dim_market": ("market_label",),
    "dim_offer": ("offer_type",),
    "dim_property": ("property_type", "floor", "area_code", "rooms_category"),
    "dim_date": ("year_month",),
    "dim_location": ("city", "region", "longitude", "latitude", "population"),
}

# Declared text widths of the star columns, in characters.
STAR_TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "dim_offer": {"offer_type": 64},
    "dim_market": {"market_label": 16},
    "dim_date": {"label": 32, "month_label": 16, "quarter_label": 7},
    "dim_location": {"country": 64, "city": 64, "region": 64, "status_label": 16},
    "dim_property": {"property_type": 64, "area_category": 6, "rooms_category": 2},
    "fact_offer_snapshot": {},
}

CITY_STATUS_SCHEMA = _schema(
    ("city_name", T.StringType(), False),
    ("status_code", T.IntegerType(), False),
    ("status_name", T.StringType(), False),
)
