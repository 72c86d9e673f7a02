"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple((k, "" if x is None else (repr(type(x).__name__), x)) for k, x in (_flat(v) for v in row))


def _flat(v):
    tag, x = v
    if tag == "f":
        return tag, round(x, 6)
    return tag, str(x)


def _close(a, b, rel: float) -> bool:
    ta, xa = a
    tb, xb = b
    if ta == "f" or tb == "f":
        if xa is None or xb is None:
            return xa is None and xb is None
        fa, fb = float(xa), float(xb)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if ta == "l" and tb == "l":
        return len(xa) == len(xb) and all(_close(p, q, rel) for p, q in zip(xa, xb))
    return xa == xb


def assert_same_rows(df: DataFrame, expected: Sequence[Sequence], rel: float = 1e-9) -> None:
    """Both sides hold the same multiset of rows, floats compared with a relative tolerance."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {g} != {w}"
