"""Area repair and the area and rooms bands of the property dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower edges of the area bands in square metres; below the first edge is band 1
# ('00-19') and at or above the last is the open band '100+'.
AREA_BAND_EDGES = (20, 30, 40, 50, 60, 70, 80, 90, 100)

# Areas above this lost their decimal point; they are divided by REPAIR_DIVISOR once.
REPAIR_THRESHOLD = 1500
REPAIR_DIVISOR = 100


def repair_area(area: Column, threshold: float = REPAIR_THRESHOLD, divisor: float = REPAIR_DIVISOR) -> Column:
    """Undo a lost decimal point: above ``threshold`` divide once and round to 2 places.

    Rounding is half away from zero on the decimal value, so 1999.5 becomes 20.0.
    NULL stays NULL.
    """
    return F.when(area > threshold, F.round(area / divisor, 2)).otherwise(area)


def _band_labels() -> list[str]:
    lows = (0, *AREA_BAND_EDGES[:-1])
    labels = [f"{low:02d}-{high - 1:02d}" for low, high in zip(lows, AREA_BAND_EDGES)]
    return [*labels, f"{AREA_BAND_EDGES[-1]}+"]


AREA_BAND_LABELS = tuple(_band_labels())


def area_band_code(area: Column) -> Column:
    """Band code 1..10 of a repaired area; upper bounds are exclusive, NULL stays NULL."""
    result = F.when(area.isNull(), F.lit(None).cast("int"))
    for code, edge in enumerate(AREA_BAND_EDGES, start=1):
        result = result.when(area < edge, F.lit(code))
    return result.otherwise(F.lit(len(AREA_BAND_EDGES) + 1))


def area_band_label(code: Column) -> Column:
    """Caption of a band code: ``00-19`` .. ``90-99``, ``100+``; NULL stays NULL."""
    labels = F.array(*[F.lit(x) for x in AREA_BAND_LABELS])
    return F.when(code.between(1, len(AREA_BAND_LABELS)), F.element_at(labels, code.cast("int")))


def rooms_band(rooms: Column) -> Column:
    """Rooms below four as text, otherwise ``4+``; NULL stays NULL."""
    return F.when(rooms.isNull(), F.lit(None).cast("string")).when(rooms < 4, rooms.cast("string")).otherwise("4+")


def band_to_number(band: Column) -> Column:
    """Rooms band read back as a number, ``4+`` as 4."""
    return F.when(band == "4+", F.lit(4)).otherwise(band.try_cast("int"))
