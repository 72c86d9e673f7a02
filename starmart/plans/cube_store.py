"""The stored cube: brought up to date from added facts, and counted without doubles.

Cells hold sums, so the cells of new facts can be added to the stored ones. The
cube is stored in numbered states; state n holds the star's first n appends. A state
counts once it is in the ledger, so an update that stopped is simply repeated.

Numbers of different flats can't be added up, as a flat may be on offer in several cells.
The finest cells therefore keep a sketch of their flats, and coarser cells merge these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cube as ops
from starmart.plans import cube
from starmart.plans.reports import fact_with
from starmart.plans.star import Star, read_star
from starmart.plans.warehouse import appended_facts, appends_done
from starmart.sources import warehouse

STATES = "cube_states"
CELL = ("grouping_id", *cube.CELL_LEVELS)

# Registers of a sketch, as a power of two: a standard error under 1 %, and exact for small numbers.
SKETCH_SIZE = 14
FINEST_FLATS = "cube_flats"


def stored_state(spark: SparkSession, root: str) -> int | None:
    """The number of appends that the stored cells hold; None before the first processing."""
    states = warehouse.read_stored(spark, root, STATES)
    return None if states is None else states.agg(F.max("state")).first()[0]


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """The stored cells, with ``new_offers``, the facts that the last update added to each."""
    return warehouse.read_stored(spark, root, f"cube_cells/{stored_state(spark, root)}")


def _store(spark: SparkSession, cells: DataFrame, root: str, state: int) -> DataFrame:
    warehouse.write_table(cells, root, f"cube_cells/{state}")
    spark.createDataFrame([(state,)], "state int").write.mode("append").parquet(warehouse.table_location(root, STATES))
    return read_cells(spark, root)


def process_cube(spark: SparkSession, star_root: str, root: str) -> DataFrame:
    """Compute all cells from the whole fact and store them."""
    cells = cube.cells(read_star(spark, star_root)).withColumn("new_offers", F.lit(0).cast("bigint"))
    return _store(spark, cells, root, appends_done(spark, star_root))


def update_cube(spark: SparkSession, star_root: str, root: str) -> DataFrame:
    """Add the facts appended since the last state to the stored cells.

    Only those facts are read. Without any the cells stay as they are, so repeating an
    update changes nothing. Cells that only new facts fill appear.
    """
    state, target = stored_state(spark, root), appends_done(spark, star_root)
    if state is None:
        return process_cube(spark, star_root, root)
    before = read_cells(spark, root)
    if state == target:
        return before
    star = read_star(spark, star_root)
    added = cube.cells(Star({**star.tables, "fact_offer_snapshot": appended_facts(spark, star_root, state + 1, target)}, star.rows))
    both = before.withColumn("new_offers", F.lit(0).cast("bigint")).unionByName(added.withColumn("new_offers", F.col("offers")))
    merged = both.groupBy(*CELL).agg(*ops.summed_measures(), F.sum("new_offers").alias("new_offers"))
    return _store(spark, merged, root, target)


def distinct_flats(star: Star, root: str) -> DataFrame:
    """Offers and different flats of every cube cell.

    Offers show the same flat when location, property and area agree; type, market,
    month and price may differ. Sketches of the finest cells are stored under ``root``;
    coarser cells follow from them without the fact.
    """
    offers = fact_with(
        star,
        "dim_offer",
        "dim_market",
        "dim_date",
        "dim_location",
        "dim_property",
        columns={
            "dim_offer": ["offer_type"],
            "dim_market": ["market_label"],
            "dim_date": ["year"],
            "dim_location": ["region"],
            "dim_property": ["rooms_category"],
        },
    )
    flat = F.xxhash64("location_key", "property_key", F.col("area").isNull(), "area")
    finest = offers.groupBy(*cube.CELL_LEVELS).agg(
        F.count(F.lit(1)).alias("offers"), F.hll_sketch_agg(flat, SKETCH_SIZE).alias("flats")
    )
    warehouse.write_table(finest, root, FINEST_FLATS)
    stored = warehouse.read_stored(star.fact.sparkSession, root, FINEST_FLATS)
    return stored.cube(*cube.CELL_LEVELS).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("offers").alias("offers"),
        F.hll_sketch_estimate(F.hll_union_agg("flats")).alias("flats"),
    ).select(*CELL, "offers", "flats")
