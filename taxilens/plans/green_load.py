"""The green jobs after cleaning: restartable extract, gazetteer enrichment,
warehouse loads, monthly export and the end-to-end application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import config, schemas
from taxilens.operators import encoding, geo
from taxilens.operators.rows import gap_free_index, position_index
from taxilens.plans.green_clean import ZONE_COLUMNS, clean_green
from taxilens.plans.green_ingest import quarantined_green, type_green
from taxilens.sources.fs import version
from taxilens.sources.sinks import (
    Scratch, Warehouse, add_build, flatten_for_files, latest_build, materialize_once, write_csv, write_parquet,
)
from taxilens.sources.tables import GREEN_TRIPS, INPUT_ORDER, read_green_raw, read_zones, table_path, with_input_order

COORDINATE_COLUMNS = {"pu_location": "pu_coordinates", "do_location": "do_coordinates"}
TRIPS_TABLE = "green_trips_clean"
LOOKUP_TABLE = "lookup_table"
TYPED_TABLE = "green_trips_typed"


def green_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Output folders of the green jobs. Builds of the cleaned table and its lookup lie under the
    version of the trips they were made from, so changed trips are cleaned anew."""
    root = f"{config.output_root(spark, data_dir)}/green"
    trips = version(spark, table_path(data_dir, GREEN_TRIPS))
    return {name: f"{root}/{name}" for name in ("enriched", "enriched_csv", "by_month", "reports")} \
        | {name: f"{root}/{name}/{trips}" for name in ("clean", "lookup", "quarantine", "trips", "fit", "later")}


def gazetteer(zones: DataFrame) -> DataFrame:
    """One coordinate pair per location; the row stored last wins."""
    return geo.latest_coordinates(zones, INPUT_ORDER)


def zone_lookup(cleaned: DataFrame) -> DataFrame:
    """Long lookup of both zone columns: (column_name, original_value, imputed_value)."""
    return encoding.sorted_codes(cleaned, ZONE_COLUMNS)


def extract_clean(spark: SparkSession, raw: DataFrame, clean_out: str, lookup_out: str):
    """Reuses a complete stored cleaned output, else cleans and stores it; the
    same holds for its zone lookup. With both stored, nothing is written.

    Completeness is checked before anything is fitted, so a rerun after a
    finished write costs one read. Returns (cleaned, lookup, built).
    """
    with Scratch(spark) as scratch:
        cleaned, built = materialize_once(spark, clean_out, lambda: clean_green(raw, keep=scratch.keep)[0])
    lookup, _ = materialize_once(spark, lookup_out, lambda: zone_lookup(cleaned))
    return cleaned, lookup, built


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds pu_coordinates and do_coordinates; the row count never changes."""
    return geo.add_coordinates(trips, gazetteer(zones), COORDINATE_COLUMNS)


def load_indexed(warehouse: Warehouse, df: DataFrame, name: str, order) -> DataFrame:
    """Replaces warehouse table `name` with `df`'s rows, structs flattened,
    and a leading gap-free `index` following `order`. Returns the stored table."""
    order = [order] if isinstance(order, str) else list(order)
    return warehouse.replace(flatten_for_files(gap_free_index(df, order)), name)


def load_trips(warehouse: Warehouse, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Replaces the warehouse's trips by `trips` with gazetteer coordinates and a leading gap-free
    `index` in stored order. `trips` is a file scan that carries its input order."""
    indexed = position_index(enrich(trips, zones), trips, INPUT_ORDER)
    return warehouse.replace(flatten_for_files(indexed.drop(INPUT_ORDER)), TRIPS_TABLE)


def green_extract_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned green table, built once and reused while it is complete, with its quarantine."""
    paths = green_paths(spark, data_dir)
    materialize_once(spark, paths["quarantine"], lambda: quarantined_green(read_green_raw(spark, data_dir)))
    cleaned, _, _ = extract_clean(spark, read_green_raw(spark, data_dir, keep_order=True),
                                  paths["clean"], paths["lookup"])
    return cleaned


def green_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans green trips from scratch, writes the cleaned table (Parquet), its
    zone lookup and the trips with unreadable times, unchanged, as quarantine.
    Returns the cleaned table as stored."""
    paths = green_paths(spark, data_dir)
    add_build(quarantined_green(read_green_raw(spark, data_dir)), paths["quarantine"])
    with Scratch(spark) as scratch:
        cleaned, _ = clean_green(read_green_raw(spark, data_dir, keep_order=True), keep=scratch.keep)
        stored = spark.read.parquet(add_build(cleaned, paths["clean"]))
    add_build(zone_lookup(stored), paths["lookup"])
    return stored


def green_enrich_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green trips with gazetteer coordinates, written as a table."""
    paths = green_paths(spark, data_dir)
    enriched = enrich(read_green_raw(spark, data_dir), read_zones(spark, data_dir))
    write_parquet(enriched, paths["enriched"])
    return spark.read.parquet(paths["enriched"])


def green_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched green trips and the zone lookup loaded into the warehouse,
    each replacing its table and carrying a gap-free 0-based index."""
    warehouse = Warehouse(spark, data_dir)
    stored = load_trips(warehouse, read_green_raw(spark, data_dir, keep_order=True), read_zones(spark, data_dir))
    lookup = zone_lookup(read_green_raw(spark, data_dir))
    load_indexed(warehouse, lookup, LOOKUP_TABLE, ["column_name", "imputed_value"])
    return stored


def report_frames(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The three report tables of the green application."""
    from taxilens.tasks.green_reports import (
        distance_by_pickup_hour_frame, tolls_by_dropoff_top15_frame, top_tip_zones_frame,
    )
    return {
        "distance_by_pickup_hour": distance_by_pickup_hour_frame(cleaned, F.col(schemas.GREEN_PICKUP)),
        "top_tip_zones": top_tip_zones_frame(cleaned),
        "tolls_by_dropoff_top15": tolls_by_dropoff_top15_frame(cleaned),
    }


def green_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean (reusing a complete earlier result), enrich, load trips and lookup
    into the warehouse and write the three report tables.

    Returns (output, location, rows): one row per output written.
    """
    paths = green_paths(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    raw = read_green_raw(spark, data_dir, keep_order=True)
    quarantine, _ = materialize_once(spark, paths["quarantine"],
                                     lambda: quarantined_green(read_green_raw(spark, data_dir)))
    cleaned, lookup, _ = extract_clean(spark, raw, paths["clean"], paths["lookup"])
    zones = read_zones(spark, data_dir)
    write_csv(enrich(cleaned, zones), paths["enriched_csv"])
    trips = load_trips(warehouse, with_input_order(cleaned), zones)
    lookup_table = load_indexed(warehouse, lookup, LOOKUP_TABLE, ["column_name", "imputed_value"])
    written = [("cleaned", latest_build(spark, paths["clean"]), cleaned.count()),
               ("quarantine", latest_build(spark, paths["quarantine"]), quarantine.count()),
               ("warehouse." + TRIPS_TABLE, warehouse.path(TRIPS_TABLE), trips.count()),
               ("warehouse." + LOOKUP_TABLE, warehouse.path(LOOKUP_TABLE), lookup_table.count())]
    for name, frame in report_frames(cleaned).items():
        path = f"{paths['reports']}/{name}"
        write_parquet(frame, path)
        written.append(("report." + name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "output string, location string, rows bigint")


def export_by_month(typed: DataFrame, out: str, pickup: str = schemas.GREEN_PICKUP) -> DataFrame:
    """Writes typed trips into `year=YYYY/month=MM` folders, replacing only the
    months present, and returns (year, month, trip_count) of what was written.

    Read the export back with an explicit schema (or with partition type
    inference off) so that `month` stays text such as '03'.
    """
    dated = typed.withColumns({"year": F.year(F.col(pickup)),
                               "month": F.lpad(F.month(F.col(pickup)).cast("string"), 2, "0")})
    write_parquet(dated, out, partition_by=["year", "month"], replace_partitions_only=True)
    return dated.groupBy(F.col("year").cast("int").alias("year"), "month") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))


def export_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed green trips written per pickup year and month."""
    typed = type_green(read_green_raw(spark, data_dir))
    return export_by_month(typed, green_paths(spark, data_dir)["by_month"])


def load_trips_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the typed trip table in the warehouse unless it exists; an
    existing table is reported and returned unchanged."""
    warehouse = Warehouse(spark, data_dir)
    typed = type_green(read_green_raw(spark, data_dir))
    table, _ = warehouse.create_if_absent(typed, TYPED_TABLE)
    return table


_PICKUP_SQL = "try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')"
_DROPOFF_SQL = "try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')"

GREEN_WAREHOUSE_LOAD_SQL = f"""
WITH z AS (SELECT Location, Latitude, Longitude, row_number() OVER () AS rn FROM zones),
g AS (SELECT Location, arg_max(Latitude, rn) AS latitude, arg_max(Longitude, rn) AS longitude
      FROM z GROUP BY Location),
t AS (SELECT *, row_number() OVER () - 1 AS idx FROM green_trips)
SELECT CAST(t.idx AS BIGINT) AS index, {", ".join("t." + c for c in schemas.GREEN_COLUMNS)},
  gp.latitude AS pu_latitude, gp.longitude AS pu_longitude,
  gd.latitude AS do_latitude, gd.longitude AS do_longitude
FROM t LEFT JOIN g gp ON t.pu_location = gp.Location LEFT JOIN g gd ON t.do_location = gd.Location
"""

EXPORT_TRIPS_BY_MONTH_SQL = f"""
SELECT CAST(year({_PICKUP_SQL}) AS INTEGER) AS year,
       lpad(CAST(month({_PICKUP_SQL}) AS VARCHAR), 2, '0') AS month,
       CAST(count(*) AS BIGINT) AS trip_count
FROM green_trips WHERE {_PICKUP_SQL} IS NOT NULL AND {_DROPOFF_SQL} IS NOT NULL
GROUP BY 1, 2
"""
