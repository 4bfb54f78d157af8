"""Fitting statistics: one aggregate, one small row back to the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_values(df: DataFrame, aggregates: dict[str, Column]) -> dict:
    """Evaluates named aggregates in a single pass; returns {name: value}."""
    if not aggregates:
        return {}
    row = df.agg(*[agg.alias(name) for name, agg in aggregates.items()]).first()
    return row.asDict(recursive=True) if row is not None else {n: None for n in aggregates}


def _magnitude_bin(value: Column) -> Column:
    """A whole number that never falls as `value` rises; values of one bin differ by about a thousandth."""
    size = F.floor(F.least(F.log(F.abs(value)), F.lit(800.0)) * 1024 + 1_000_000)
    return F.when(F.isnan(value), F.lit(2_000_000)).when(value == 0, F.lit(0)).otherwise(F.when(value > 0, size).otherwise(-size))


def quantiles_by_column(df: DataFrame, columns, probabilities) -> DataFrame:
    """(column_name, quantiles): exact, linearly interpolated quantiles of the
    non-null values of each column, in one job.

    The columns are stacked as (column_name, value) and counted per distinct value, with partial
    aggregation before the shuffle. Counts are added up per bin of similar values, which shows the
    bins that hold the wanted ranks. Only the values of those bins are put in order, each bin in a
    task of its own, so no task ever sees all distinct values of a column.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])))
    counts = stacked.filter(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("bin", _magnitude_bin(F.col("value")))
    before = Window.partitionBy("column_name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counts.groupBy("column_name", "bin").agg(F.sum("n").alias("size")) \
        .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))) \
        .withColumn("last", F.sum("size").over(Window.partitionBy("column_name")) - 1)
    places = F.array(*[F.lit(float(p)) * F.col("last") for p in probabilities])
    wanted = bins.select("column_name", "bin", "start", "size", F.posexplode(places).alias("which", "place")) \
        .where((F.ceil("place") >= F.col("start")) & (F.floor("place") < F.col("start") + F.col("size")))
    within = Window.partitionBy("column_name", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    # At most two bins per quantile are wanted, so this side is small whatever the table's size.
    held = wanted.groupBy("column_name", "bin").agg(F.first("start").alias("start"), F.collect_list(F.struct("which", "place")).alias("wanted"))
    ranked = counts.join(F.broadcast(held), ["column_name", "bin"]) \
        .withColumn("from", F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    low, high = F.floor("place"), F.ceil("place")
    holds = lambda rank: F.max(F.when((rank >= F.col("from")) & (rank < F.col("from") + F.col("n")), F.col("value")))
    found = ranked.select("column_name", "value", "n", "from", F.inline("wanted")).groupBy("column_name", "which", "place") \
        .agg(holds(low).alias("a"), holds(high).alias("b"))
    value = F.when((low == high) | (F.col("a") == F.col("b")), F.col("a")) \
        .otherwise((high - F.col("place")) * F.col("a") + (F.col("place") - low) * F.col("b"))
    return found.groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("which", value.alias("q"))))["q"].alias("quantiles"))


def fit_quantiles(df: DataFrame, columns, probabilities) -> dict[str, list | None]:
    """{column: [quantile, ...]} from `quantiles_by_column`; None for a column
    without values."""
    found = {r["column_name"]: [float(v) for v in r["quantiles"]]
             for r in quantiles_by_column(df, columns, probabilities).collect()}
    return {c: found.get(c) for c in columns}


def approx_quantiles(column: str, probabilities, accuracy: int = 10_000) -> Column:
    """Quantiles from a mergeable sketch; rank error about 1/accuracy of n."""
    return F.percentile_approx(F.col(column), [float(p) for p in probabilities], accuracy)


@dataclass(frozen=True)
class Fence:
    """Percentiles of a column and its outlier fences."""

    column: str
    p10: float | None
    p25: float | None
    p75: float | None
    p90: float | None
    factor: float = 2.5

    @property
    def lower(self) -> float | None:
        if self.p25 is None or self.p75 is None:
            return None
        return self.p25 - self.factor * (self.p75 - self.p25)

    @property
    def upper(self) -> float | None:
        if self.p25 is None or self.p75 is None:
            return None
        return self.p75 + self.factor * (self.p75 - self.p25)
