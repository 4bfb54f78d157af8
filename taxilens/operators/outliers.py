"""Outlier fences, counts and treatments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.fitting import (
    Fence, approx_quantiles, fit_quantiles, fit_values, quantiles_by_column,
)

FENCE_FACTOR = 2.5
FENCE_PROBABILITIES = (0.10, 0.25, 0.75, 0.90)


def fences_frame(df: DataFrame, columns, factor: float = FENCE_FACTOR, approximate: bool = False,
                 accuracy: int = 10_000) -> DataFrame:
    """One row per column: p10, p25, p75, p90, lower_fence and upper_fence.

    Fences are p25 - factor x IQR and p75 + factor x IQR. Exact quantiles
    come from `quantiles_by_column`; approximate ones from mergeable sketches
    in a single aggregate.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, __pos int")
    if approximate:
        q = df.agg(*[approx_quantiles(c, FENCE_PROBABILITIES, accuracy).alias(f"__q{i}")
                     for i, c in enumerate(columns)])
        per_column = q.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__q{i}").alias("quantiles"))
            for i, c in enumerate(columns)])))
    else:
        per_column = quantiles_by_column(df, columns, FENCE_PROBABILITIES)
    qs = F.col("quantiles")
    p25, p75 = qs[1].cast("double"), qs[2].cast("double")
    return names.join(F.broadcast(per_column), "column_name", "left").orderBy("__pos").select(
        "column_name", qs[0].cast("double").alias("p10"), p25.alias("p25"), p75.alias("p75"),
        qs[3].cast("double").alias("p90"),
        (p25 - F.lit(factor) * (p75 - p25)).alias("lower_fence"),
        (p75 + F.lit(factor) * (p75 - p25)).alias("upper_fence"))


def fit_fences(df: DataFrame, columns, factor: float = FENCE_FACTOR,
               approximate: bool = False) -> dict[str, Fence]:
    """Fitted fences per column, fetched as one small row per column."""
    if approximate:
        values = fit_values(df, {f"__q{i}": approx_quantiles(c, FENCE_PROBABILITIES)
                                 for i, c in enumerate(columns)})
        found = {c: values.get(f"__q{i}") for i, c in enumerate(columns)}
    else:
        found = fit_quantiles(df, columns, FENCE_PROBABILITIES)
    return {c: Fence(c, *[None if v is None else float(v) for v in (found.get(c) or [None] * 4)],
                     factor=factor) for c in columns}


def outlier_counts(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """(column_name, below_count, above_count): non-null values strictly outside."""
    aggs = []
    for i, (c, fence) in enumerate(fences.items()):
        lower = F.lit(fence.lower).cast("double")
        upper = F.lit(fence.upper).cast("double")
        aggs.append(F.count_if(F.coalesce(F.col(c) < lower, F.lit(False))).alias(f"__b{i}"))
        aggs.append(F.count_if(F.coalesce(F.col(c) > upper, F.lit(False))).alias(f"__a{i}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"__b{i}").cast("bigint").alias("below_count"),
                     F.col(f"__a{i}").cast("bigint").alias("above_count"))
            for i, c in enumerate(fences)]
    return counts.select(F.inline(F.array(*rows)))


def replaced_outliers(column: Column, fence: Fence, swapped: bool = False, tolerance: float = 0.0) -> Column:
    """Below the lower fence becomes p10, above the upper fence p90 (exchanged
    when `swapped`). Values inside the fences stay, even beyond p10 or p90, and so do those
    outside by no more than `tolerance`, which allows for rounding in the fence itself."""
    if fence.lower is None:
        return column
    low_value, high_value = (fence.p90, fence.p10) if swapped else (fence.p10, fence.p90)
    return (F.when(column < F.lit(fence.lower - tolerance), F.lit(low_value))
            .when(column > F.lit(fence.upper + tolerance), F.lit(high_value))
            .otherwise(column))


def replace_outliers(df: DataFrame, fences: dict[str, Fence], swapped=()) -> DataFrame:
    """Applies `replaced_outliers` to every fenced column in one projection."""
    return df.withColumns({c: replaced_outliers(F.col(c), f, c in swapped) for c, f in fences.items()})


def impossible_trip(passengers: Column, fare: Column, tolls: Column, surcharge: Column,
                    distance: Column, seconds: Column, max_passengers: int = 6,
                    max_fare: float = 200.0, max_tolls: float = 50.0,
                    invalid_surcharge: float = -0.3, phantom_max_seconds: int = 0) -> Column:
    """True for a row the cleaning treats as impossible; a test meeting a null is false."""
    tests = [
        passengers > max_passengers,
        fare > max_fare,
        tolls > max_tolls,
        surcharge == invalid_surcharge,
        phantom_trip(fare, distance, seconds, phantom_max_seconds),
    ]
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out


def phantom_trip(fare: Column, distance: Column, seconds: Column, max_seconds: int = 0) -> Column:
    """A charged trip of zero distance lasting between 0 and `max_seconds`."""
    return (fare > 0) & (distance == 0) & seconds.between(0, max_seconds)


def fit_median(df: DataFrame, column: str) -> float | None:
    """Exact median of the non-null values (mean of the two middle ones)."""
    found = fit_quantiles(df, [column], [0.5])[column]
    return None if found is None else found[0]


def cap_with_value(column: Column, limit: float, value: float | None) -> Column:
    """Values above `limit` become `value`."""
    if value is None:
        return column
    return F.when(column > F.lit(limit), F.lit(float(value))).otherwise(column)


def long_trips(df: DataFrame, seconds: Column, min_seconds: int = 72_000,
               distance: str = "trip_distance", long_miles: float = 30.0) -> DataFrame:
    """Trips lasting over `min_seconds`, with trip_duration_hours and
    long_distance (distance above `long_miles`; null distance gives false)."""
    return (df.filter(seconds > min_seconds)
            .withColumn("trip_duration_hours", seconds / F.lit(3600.0))
            .withColumn("long_distance", F.coalesce(F.col(distance) > long_miles, F.lit(False))))
