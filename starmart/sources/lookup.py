"""The built-in capital-status lookup.

The warehouse gives every city a status: the national capital, a regional capital,
or a small town. When no lookup table is delivered this one is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import CITY_STATUS_SCHEMA

NATIONAL_CAPITAL = (1, "National Capital")
REGIONAL_CAPITAL = (2, "Regional capital")
SMALL_TOWN = (3, "Small town")

# Polish capitals: Warszawa is the national capital, the others regional capitals.
NATIONAL_CAPITAL_CITIES = ("Warszawa",)
REGIONAL_CAPITAL_CITIES = (
    "Białystok",
    "Bydgoszcz",
    "Toruń",
    "Gdańsk",
    "Gorzów Wielkopolski",
    "Zielona Góra",
    "Katowice",
    "Kielce",
    "Kraków",
    "Lublin",
    "Łódź",
    "Olsztyn",
    "Opole",
    "Poznań",
    "Rzeszów",
    "Szczecin",
    "Wrocław",
)


def default_city_status(spark: SparkSession) -> DataFrame:
    rows = [(c, *NATIONAL_CAPITAL) for c in NATIONAL_CAPITAL_CITIES]
    rows += [(c, *REGIONAL_CAPITAL) for c in REGIONAL_CAPITAL_CITIES]
    return spark.createDataFrame(rows, CITY_STATUS_SCHEMA)
