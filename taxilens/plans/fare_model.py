"""Fare estimates for yellow trips, learned from earlier trips and kept as a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import config
from taxilens.operators.joins import bounded_broadcast
from taxilens.schemas import YELLOW_PICKUP
from taxilens.sources.sinks import add_build
from taxilens.sources.tables import read_yellow

LEARN_UNTIL = "2023-03-16 00:00:00"
LEAST_TRIPS = 100
UNKNOWN_BAND = -1.0


def distance_band(distance: Column) -> Column:
    """Bands that widen with the distance, each about an eighth longer than the one before; a missing
    distance has a band of its own."""
    miles = F.least(F.greatest(distance, F.lit(0.0)), F.lit(1e6))
    return F.when(distance.isNull() | F.isnan(distance), UNKNOWN_BAND).otherwise(F.round(8 * F.log1p(miles)))


def fit_fares(trips: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """Median fare (rate_type, band, trips, fare) per rate type and distance band with at least `least_trips`
    trips, per band (rate_type null), and over all trips (both null).

    Every trip with a fare counts. Each task first counts its trips per fare, so a common band moves little data.
    """
    known = trips.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")) \
        .select("rate_type", distance_band(F.col("trip_distance")).alias("band"), "fare_amount")
    median = F.percentile("fare_amount", F.lit(0.5)).alias("fare")
    fine = known.where("rate_type is not null").groupBy("rate_type", "band").agg(F.count("*").alias("trips"), median)
    rest = known.groupingSets([[F.col("band")], []], F.col("band")).agg(F.count("*").alias("trips"), median)
    return fine.where(F.col("trips") >= least_trips) \
        .unionByName(rest.select(F.lit(None).cast("string").alias("rate_type"), "band", "trips", "fare"))


def estimate_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Adds `estimated_fare` from the finest group of the model that a trip belongs to; 0 if the model
    was learned from no trip. Rows are neither lost nor repeated."""
    overall = model.where("band is null").select("fare").first()
    fine = model.where("rate_type is not null").select(F.col("rate_type").alias("__rate"), F.col("band").alias("__band"), F.col("fare").alias("__fine"))
    coarse = model.where("rate_type is null and band is not null").select(F.col("band").alias("__any"), F.col("fare").alias("__coarse"))
    band = distance_band(F.col("trip_distance"))
    fallback = F.lit(overall["fare"] if overall and overall["fare"] is not None else 0.0)
    return trips.join(bounded_broadcast(fine), (F.col("rate_type") == F.col("__rate")) & (band == F.col("__band")), "left") \
        .join(bounded_broadcast(coarse), band == F.col("__any"), "left") \
        .select(*[trips[c] for c in trips.columns], F.coalesce("__fine", "__coarse", fallback).alias("estimated_fare"))


def yellow_fare_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns fares from the trips of the month's first half, stores the model as a new build, and
    estimates the fares of the trips after it from the stored model."""
    trips = read_yellow(spark, data_dir)
    split = F.lit(LEARN_UNTIL).cast("timestamp_ntz")
    path = f"{config.output_root(spark, data_dir)}/yellow/fare_model"
    model = spark.read.parquet(add_build(fit_fares(trips.where(F.col(YELLOW_PICKUP) < split)), path))
    return estimate_fares(trips.where(F.col(YELLOW_PICKUP) >= split), model) \
        .select(YELLOW_PICKUP, "pu_location", "do_location", "passenger_count", "trip_distance", "fare_amount", "estimated_fare")


YELLOW_FARE_ESTIMATE_SQL = f"""
WITH t AS (SELECT *, CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN {UNKNOWN_BAND}
                     ELSE round(8 * ln(1 + least(greatest(trip_distance, 0), 1e6))) END AS band FROM yellow_trips),
l AS (SELECT * FROM t WHERE {YELLOW_PICKUP} < '{LEARN_UNTIL}' AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)),
f AS (SELECT rate_type, band, median(fare_amount) AS fare FROM l WHERE rate_type IS NOT NULL
      GROUP BY ALL HAVING count(*) >= {LEAST_TRIPS}),
c AS (SELECT band, median(fare_amount) AS fare FROM l GROUP BY ALL),
o AS (SELECT median(fare_amount) AS fare FROM l)
SELECT {YELLOW_PICKUP}, pu_location, do_location, passenger_count, trip_distance, fare_amount,
       coalesce(f.fare, c.fare, o.fare, 0) AS estimated_fare
FROM t LEFT JOIN f USING (rate_type, band) LEFT JOIN c USING (band) CROSS JOIN o
WHERE {YELLOW_PICKUP} >= '{LEARN_UNTIL}'
"""
