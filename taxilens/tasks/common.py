"""Shared pieces of the named queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.timefns import parse_time_text
from taxilens.schemas import GREEN_DROPOFF, GREEN_PICKUP


def green_pickup() -> Column:
    """Green pickup time parsed from its text; null when empty or malformed."""
    return parse_time_text(F.col(GREEN_PICKUP))


def green_dropoff() -> Column:
    return parse_time_text(F.col(GREEN_DROPOFF))


def mean_by(df: DataFrame, keys, value: str, name: str, drop_null_keys: bool = True) -> DataFrame:
    """Mean of the non-null values of `value` per key."""
    if isinstance(keys, str):
        keys = [keys]
    base = df
    if drop_null_keys:
        for k in keys:
            base = base.filter(F.col(k).isNotNull())
    return base.groupBy(*keys).agg(F.avg(F.col(value)).alias(name))


def count_by(df: DataFrame, keys, name: str = "trip_count", drop_null_keys: bool = False) -> DataFrame:
    if isinstance(keys, str):
        keys = [keys]
    base = df
    if drop_null_keys:
        for k in keys:
            base = base.filter(F.col(k).isNotNull())
    return base.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))
