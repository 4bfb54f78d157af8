"""Gazetteer lookups: zone text to coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.labels import coordinate_pair
from taxilens.functions.names import quoted
from taxilens.operators.joins import bounded_broadcast


def latest_coordinates(zones: DataFrame, order: str, location: str = "Location",
                       latitude: str = "Latitude", longitude: str = "Longitude") -> DataFrame:
    """(location, coordinates): one row per location, the row stored last winning."""
    return zones.groupBy(F.col(location).alias("location")).agg(
        F.max_by(coordinate_pair(F.col(latitude), F.col(longitude)), F.col(order)).alias("coordinates"))


def add_coordinates(df: DataFrame, gazetteer: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds a coordinate struct per zone column ({zone column: output column})
    by exact text match; misses and null zones give null. The row count never
    changes, since the gazetteer has one row per location.

    Every lookup joins the same broadcast side, so the gazetteer is built
    and broadcast once and reused by the later joins.
    """
    table = bounded_broadcast(gazetteer.select("location", "coordinates"))
    out = df
    for i, (zone_col, out_col) in enumerate(columns.items()):
        side = table.alias(f"__g{i}")
        kept = [out[quoted(c)] for c in out.columns]
        out = out.join(side, out[zone_col] == F.col(f"__g{i}.location"), "left") \
            .select(*kept, F.col(f"__g{i}.coordinates").alias(out_col))
    return out


def resolve_locations(df: DataFrame, gazetteer: DataFrame, columns) -> DataFrame:
    """(location, latitude, longitude) for each distinct zone text of the named
    columns that the gazetteer knows; unknown zones are omitted."""
    zones = None
    for c in columns:
        part = df.select(F.col(c).alias("location")).filter(F.col("location").isNotNull())
        zones = part if zones is None else zones.unionByName(part)
    zones = zones.distinct()
    table = bounded_broadcast(gazetteer)
    return zones.join(table, "location", "inner").select(
        "location", F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"))
