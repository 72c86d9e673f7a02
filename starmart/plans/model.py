"""Offer price model: price per m² by city, shrunk toward the region, with a yearly trend.

The model is log-linear: ``log(price) = log(area) + city level + trend(year)``.
A city's level is the mean log price per m² of its training offers, shrunk
toward its region's mean when the city has few offers; the trend is a line
through the yearly mean residuals, so later years are extrapolated. Offers
without a usable area fall back to the city's mean log price. Every estimate is
a grouped aggregation, so fitting scales with the data and never gathers a
city's offers in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fold, repair_area
from starmart.operators.lineage import pinned

TRAIN_YEARS = (2021, 2022)
PREDICT_YEAR = 2023
# Offers a city needs before its own level outweighs its region's.
SHRINKAGE = 5.0


def _features(rows: DataFrame) -> DataFrame:
    area = repair_area(F.col("area"))
    return rows.select(
        "*",
        fold(F.col("city_name")).alias("_city"),
        fold(F.col("voivodeship")).alias("_region"),
        F.when(area > 0, F.log(area)).alias("_log_area"),
        F.col("year").cast("double").alias("_year"),
    )


@dataclass(frozen=True)
class PriceModel:
    cities: DataFrame  # _city, _region, _level, _price_level
    regions: DataFrame  # _region, _region_level, _region_price_level
    overall: dict[str, float]  # _all_level, _all_price_level, _slope, _intercept


def fit(train: DataFrame, shrinkage: float = SHRINKAGE) -> PriceModel:
    """Fit city levels, region levels and the yearly trend on training offers.

    The offers are read once, into sums by city and year; every estimate is a
    mean over that small table.
    """
    log_price, log_m2 = F.log("price"), F.log("price") - F.col("_log_area")
    # One row per city and year; storing it fixes its size, so later joins see how small it is.
    sums = pinned(
        _features(train)
        .groupBy("_region", "_city", "_year")
        .agg(
            F.coalesce(F.sum(log_m2), F.lit(0.0)).alias("_m2"),
            F.count(log_m2).alias("_n_m2"),
            F.coalesce(F.sum(log_price), F.lit(0.0)).alias("_price"),
            F.count(log_price).alias("_n_price"),
        )
    )
    level, price_level = _mean("_m2", "_n_m2"), _mean("_price", "_n_price")
    regions = pinned(sums.groupBy("_region").agg(level.alias("_region_level"), price_level.alias("_region_price_level")))
    shrunk = (F.sum("_m2") + shrinkage * F.first("_region_level")) / (F.sum("_n_m2") + shrinkage)
    cities = pinned(
        sums.join(regions, "_region").groupBy("_city", "_region").agg(shrunk.alias("_level"), price_level.alias("_price_level"))
    )
    residuals = sums.join(cities.select("_city", "_region", "_level"), ["_city", "_region"]).withColumn(
        "_r", F.col("_m2") - F.col("_n_m2") * F.col("_level")
    )
    yearly = residuals.groupBy("_year").agg(_mean("_r", "_n_m2").alias("_r"))
    slope = F.coalesce(F.covar_pop("_year", "_r") / F.nullif(F.var_pop("_year"), F.lit(0.0)), F.lit(0.0))
    trend = yearly.where("_r is not null").agg(
        slope.alias("_slope"), (F.avg("_r") - slope * F.avg("_year")).alias("_intercept")
    )
    overall = sums.agg(level.alias("_all_level"), price_level.alias("_all_price_level"))
    # Four scalars of the fitted model.
    return PriceModel(cities=cities, regions=regions, overall=trend.first().asDict() | overall.first().asDict())


def _mean(total: str, count: str) -> Column:
    """The mean over groups of offers from their sums and counts; NULL without offers."""
    return F.try_divide(F.sum(total), F.sum(count))


def predict(model: PriceModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to each row."""
    df = (
        _features(rows)
        .join(model.cities, ["_city", "_region"], "left")
        .join(model.regions, "_region", "left")
    )
    p = {k: F.lit(v).cast("double") for k, v in model.overall.items()}
    trend: Column = p["_intercept"] + p["_slope"] * F.col("_year")
    level = F.coalesce(F.col("_level"), F.col("_region_level"), p["_all_level"])
    price_level = F.coalesce(F.col("_price_level"), F.col("_region_price_level"), p["_all_price_level"])
    log_price = F.when(F.col("_log_area").isNotNull(), F.col("_log_area") + level).otherwise(price_level) + trend
    return df.withColumn("predicted_price", F.exp(log_price)).drop(*[c for c in df.columns if c.startswith("_")])


def predict_recent_prices(valid: DataFrame) -> DataFrame:
    """Train on the valid records of the training years and predict those of the target year."""
    train = valid.where(F.col("year").isin(*TRAIN_YEARS))
    target = valid.where(F.col("year") == PREDICT_YEAR)
    return predict(fit(train), target).select("source_file", "record_number", "predicted_price")
