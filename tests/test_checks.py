"""Each integrity check finds a violation planted in an otherwise clean star."""

from __future__ import annotations

import os
import tempfile

from starmart.operators.checks import column_violations
from starmart.plans import checks


def test_column_rules(spark):
    # Made-up rows: a NULL in a required column and a text over its width.
    df = spark.createDataFrame([("abc", None, 1.0), ("abcdefgh", "x", None)], "label string, code string, v double")
    rows = {r["column_name"]: (r["nulls"], r["too_long"]) for r in column_violations(df, "t", ["code"], {"label": 5}).collect()}
    assert rows == {"label": (0, 1), "code": (1, 0)}
