"""Text labels built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_label(pickup: Column, dropoff: Column) -> Column:
    """Directed route '<pickup> to <dropoff>'; null when either zone is null."""
    return F.concat(pickup, F.lit(" to "), dropoff)


def coordinate_pair(latitude: Column, longitude: Column) -> Column:
    """Latitude and longitude packed as struct<latitude, longitude>."""
    return F.struct(latitude.cast("double").alias("latitude"),
                    longitude.cast("double").alias("longitude"))


def known_label(value: Column, known, default: str = "Other") -> Column:
    """`value` itself when it is exactly one of `known`, else `default` (null too)."""
    return F.when(value.isin(*known), value).otherwise(F.lit(default))


def decode_flags(flags: dict[str, Column], default: str = "Other") -> Column:
    """Label of the first true flag, in the order given, else `default`."""
    expr = None
    for label, flag in flags.items():
        cond = F.coalesce(flag, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
