"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import uuid

import pytest

LONG = " ".join(f"word{i % 97} of{i % 31}" for i in range(4000)) + "\n\nend"

# Invented for the tests: NULLs in every column, an empty text, white space only, a very long text, a repeated row.
ODD_ROWS = [
    (1, "The cat sat on the mat and looked at the dog.", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, " \n\t ", None, "a"),
    (5, LONG, "en", None),
    (6, "Der Hund lief über die Straße und bellte laut.", "de", "b"),
    (6, "Der Hund lief über die Straße und bellte laut.", "de", "b"),
    (None, "a row without an id", "en", "c"),
    (9, "The cat sat on the mat and looked at the dog.", "en", "c"),
    (10, "日本語 text  with   runs\tand #$% signs <|endoftext|> 123", "xx", "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd(spark):
    """The odd rows with extra columns named like the operators' own."""
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(ODD_ROWS, SCHEMA)
    return rows.withColumns({c: F.lit("x") for c in ("score", "size", "print", "copies", "rank", "key", "n", "group", "target")})


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def scratch(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)
