"""Fares are learned from stored trips, and every trip gets an estimate."""

from __future__ import annotations

import math

from taxilens.plans.fare_model import estimate_fares, fit_fares

COLUMNS = "rate_type string, trip_distance double, fare_amount double"


def test_estimates_fall_back_to_coarser_groups(spark):
    rows = [("flat", 2.0, 10.0)] * 3 + [("metered", 2.0, 20.0)] * 2 + [("metered", 50.0, 90.0), ("flat", None, 7.0),
                                                                       ("flat", 2.0, None), ("flat", 2.0, math.nan)]
    model = fit_fares(spark.createDataFrame(rows, COLUMNS), least_trips=3)
    later = [("flat", 2.0), ("metered", 2.0), ("new", 50.0), (None, 50.0), ("flat", None), ("flat", math.nan),
             ("flat", 9.0), ("flat", math.inf), ("flat", -1.0)]
    got = estimate_fares(spark.createDataFrame(later, "rate_type string, trip_distance double"), model)
    fares = [(r.rate_type, str(r.trip_distance), r.estimated_fare) for r in got.collect()]
    wanted = [10.0, 10.0, 90.0, 90.0, 7.0, 7.0, 10.0, 10.0, 10.0]
    assert sorted(fares, key=str) == sorted(((k, str(d), f) for (k, d), f in zip(later, wanted, strict=True)), key=str)


def test_a_model_of_no_trips_estimates_zero(spark):
    model = fit_fares(spark.createDataFrame([], COLUMNS))
    assert estimate_fares(spark.createDataFrame([("flat", 2.0)], "rate_type string, trip_distance double"), model).first().estimated_fare == 0


def test_estimates_beat_the_overall_median(spark):
    trips = spark.range(4000).selectExpr("'metered' AS rate_type", "id % 200 / 10D AS trip_distance",
                                         "3 + 2.5 * (id % 200 / 10D) + id % 7 / 10D AS fare_amount")
    later = estimate_fares(trips, fit_fares(trips.where("fare_amount < 1000"))).toPandas()
    error = (later.fare_amount - later.estimated_fare).abs().mean()
    assert len(later) == 4000 and error < 0.2 * (later.fare_amount - later.fare_amount.median()).abs().mean()
