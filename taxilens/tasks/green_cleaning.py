"""Cleaning steps of the green job, each runnable on its own over raw green
trips: duplicates and refund mirrors, negative-fare repairs, totals,
imputation, outliers, duration and calendar features, encodings and
gazetteer lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import schemas
from taxilens.functions.timefns import (
    date_range_text, duration_hours, duration_seconds, minutes_past_hour, range_day_type,
    sunday_week,
)
from taxilens.operators import dedup, encoding, geo, impute, outliers, repair
from taxilens.operators.rows import delete_where
from taxilens.sources.tables import INPUT_ORDER, read_green_raw, read_zones
from taxilens.tasks.common import green_dropoff, green_pickup

_COLS = ", ".join(schemas.GREEN_COLUMNS)
_PICKUP_SQL = "try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')"
_DROPOFF_SQL = "try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')"
_SECONDS_SQL = f"CAST(epoch({_DROPOFF_SQL}) - epoch({_PICKUP_SQL}) AS BIGINT)"


def _sign_free(c: str) -> str:
    double = dict((f.name, f.dataType.simpleString()) for f in schemas.GREEN_RAW_SCHEMA.fields)[c] == "double"
    return f"abs({c})" if double else c


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct green row."""
    return dedup.drop_exact_duplicates(read_green_raw(spark, data_dir))


DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM green_trips"


def drop_refund_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps the first row in input order among rows equal up to sign."""
    return dedup.drop_refund_mirrors(read_green_raw(spark, data_dir, keep_order=True), INPUT_ORDER)


DROP_REFUND_MIRRORS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS __rn FROM green_trips)
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {", ".join(_sign_free(c) for c in schemas.GREEN_COLUMNS)} ORDER BY __rn) AS __k
  FROM t) WHERE __k = 1
"""


def repair_negative_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes, sign-flips or zeroes rows with a negative fare by payment type."""
    return repair.repair_negative_fares(read_green_raw(spark, data_dir))


_NEG = "coalesce(fare_amount < 0, false)"
_ZERO = "coalesce(trip_distance = 0, false)"
_PAID = "coalesce(payment_type IN ('Cash', 'Credit Card'), false)"
_FLIP = f"({_NEG} AND {_PAID} AND trip_distance IS DISTINCT FROM 0)"
_NOCHARGE = f"({_NEG} AND {_ZERO} AND coalesce(payment_type = 'No charge', false))"
_ZEROED = set(schemas.MONEY_COMPONENTS) | {schemas.TOTAL}


def _repaired(c: str) -> str:
    kind = dict((f.name, f.dataType.simpleString()) for f in schemas.GREEN_RAW_SCHEMA.fields)[c]
    if kind != "double":
        return c
    expr = f"CASE WHEN {_FLIP} THEN abs({c}) ELSE {c} END"
    if c in _ZEROED:
        expr = f"CASE WHEN {_NOCHARGE} THEN 0.0::DOUBLE ELSE {expr} END"
    return f"{expr} AS {c}"


REPAIR_NEGATIVE_FARES_SQL = f"""
SELECT {", ".join(_repaired(c) for c in schemas.GREEN_COLUMNS)} FROM green_trips
WHERE NOT ({_NEG} AND {_ZERO} AND ({_PAID} OR coalesce(payment_type = 'Dispute', false)))
"""

_SUM_SQL = " + ".join(f"coalesce({c}, 0.0::DOUBLE)" for c in schemas.MONEY_COMPONENTS)


def reconcile_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raises each total to the sum of its six components when that is larger."""
    return repair.reconcile_total(read_green_raw(spark, data_dir))


RECONCILE_TOTAL_SQL = f"""
SELECT * REPLACE (CASE WHEN ({_SUM_SQL}) > total_amount THEN ({_SUM_SQL}) ELSE total_amount END
                  AS total_amount)
FROM green_trips
"""


def recompute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets every total to the sum of its six components."""
    return repair.recompute_total(read_green_raw(spark, data_dir))


RECOMPUTE_TOTAL_SQL = f"SELECT * REPLACE (({_SUM_SQL}) AS total_amount) FROM green_trips"


def impute_green_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median passengers, extra by pickup hour or from the total, modal payment type."""
    trips = read_green_raw(spark, data_dir)
    fitted = impute.fit_green_imputation(trips)
    return impute.impute_green(trips, fitted, F.hour(green_pickup()))


IMPUTE_GREEN_MISSING_SQL = f"""
WITH m AS (SELECT median(passenger_count) AS med FROM green_trips),
p AS (SELECT payment_type AS mode_pt FROM green_trips WHERE payment_type IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, payment_type LIMIT 1)
SELECT * EXCLUDE (med, mode_pt) REPLACE (
  coalesce(passenger_count, med) AS passenger_count,
  coalesce(extra, CASE WHEN hour({_PICKUP_SQL}) BETWEEN 16 AND 19 THEN 1.0::DOUBLE
                       WHEN hour({_PICKUP_SQL}) BETWEEN 20 AND 23 THEN 0.5::DOUBLE
                       WHEN {_PICKUP_SQL} IS NOT NULL
                         THEN total_amount - improvement_surcharge - tolls_amount - tip_amount
                  END) AS extra,
  coalesce(payment_type, mode_pt) AS payment_type)
FROM green_trips LEFT JOIN m ON true LEFT JOIN p ON true
"""


def _fence_sql(columns, quantile="quantile_cont") -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{c}' AS column_name, q[1] AS p10, q[2] AS p25, q[3] AS p75, q[4] AS p90,
  q[2] - 2.5 * (q[3] - q[2]) AS lower_fence, q[3] + 2.5 * (q[3] - q[2]) AS upper_fence
FROM (SELECT {quantile}({c}, [0.1, 0.25, 0.75, 0.9]) AS q FROM green_trips)""")
    return "\nUNION ALL\n".join(parts)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p10/p25/p75/p90 and 2.5-IQR fences for seven columns, one aggregate."""
    return outliers.fences_frame(read_green_raw(spark, data_dir), schemas.FENCED_COLUMNS)


OUTLIER_FENCES_SQL = _fence_sql(schemas.FENCED_COLUMNS)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from mergeable quantile sketches, for tables too large for exact
    quantiles (rank error about 1/10,000 of the row count)."""
    return outliers.fences_frame(read_green_raw(spark, data_dir), schemas.FENCED_COLUMNS,
                                 approximate=True)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values strictly below and above the fences, per column."""
    trips = read_green_raw(spark, data_dir)
    return outliers.outlier_counts(trips, outliers.fit_fences(trips, schemas.FENCED_COLUMNS))


OUTLIER_COUNTS_SQL = "WITH f AS (" + _fence_sql(schemas.FENCED_COLUMNS) + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} < f.lower_fence) AS BIGINT) AS below_count,
  CAST(count(*) FILTER (WHERE {c} > f.upper_fence) AS BIGINT) AS above_count
FROM green_trips, f WHERE f.column_name = '{c}'""" for c in schemas.FENCED_COLUMNS)

# Columns whose outliers the green job replaces; extra takes swapped replacements.
REPLACED_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "extra")
SWAPPED_COLUMNS = ("extra",)


def replace_outliers_with_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond the fences become p10 or p90 (swapped for extra)."""
    trips = read_green_raw(spark, data_dir)
    fences = outliers.fit_fences(trips, REPLACED_COLUMNS)
    return outliers.replace_outliers(trips, fences, swapped=SWAPPED_COLUMNS)


def _replaced_sql(c: str) -> str:
    if c not in REPLACED_COLUMNS:
        return c
    low, high = ("p90", "p10") if c in SWAPPED_COLUMNS else ("p10", "p90")
    f = f"f_{c}"
    return (f"CASE WHEN {c} < {f}.lower_fence THEN {f}.{low} WHEN {c} > {f}.upper_fence "
            f"THEN {f}.{high} ELSE {c} END AS {c}")


REPLACE_OUTLIERS_WITH_PERCENTILES_SQL = "WITH f AS (" + _fence_sql(REPLACED_COLUMNS) + ")\nSELECT " + \
    ", ".join(_replaced_sql(c) for c in schemas.GREEN_COLUMNS) + "\nFROM green_trips " + " ".join(
        f"JOIN f AS f_{c} ON f_{c}.column_name = '{c}'" for c in REPLACED_COLUMNS)


def _green_seconds():
    return duration_seconds(green_pickup(), green_dropoff())


def drop_impossible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes too many passengers, huge fares or tolls, surcharge -0.3 and
    charged trips of zero distance and zero duration."""
    trips = read_green_raw(spark, data_dir)
    impossible = outliers.impossible_trip(
        F.col("passenger_count"), F.col("fare_amount"), F.col("tolls_amount"),
        F.col("improvement_surcharge"), F.col("trip_distance"), _green_seconds())
    return delete_where(trips, impossible)


DROP_IMPOSSIBLE_TRIPS_SQL = f"""
SELECT * FROM green_trips WHERE NOT (
  coalesce(passenger_count > 6, false) OR coalesce(fare_amount > 200, false)
  OR coalesce(tolls_amount > 50, false) OR coalesce(improvement_surcharge = -0.3, false)
  OR coalesce(fare_amount > 0 AND trip_distance = 0 AND {_SECONDS_SQL} = 0, false))
"""


def cap_tolls_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes tolls above 50, then replaces tolls above 10 by the remaining median."""
    kept = delete_where(read_green_raw(spark, data_dir), F.col("tolls_amount") > 50)
    median = outliers.fit_median(kept, "tolls_amount")
    return kept.withColumn("tolls_amount", outliers.cap_with_value(F.col("tolls_amount"), 10, median))


CAP_TOLLS_WITH_MEDIAN_SQL = """
WITH k AS (SELECT * FROM green_trips WHERE NOT coalesce(tolls_amount > 50, false)),
m AS (SELECT median(tolls_amount) AS med FROM k)
SELECT k.* REPLACE (CASE WHEN tolls_amount > 10 THEN m.med ELSE tolls_amount END AS tolls_amount)
FROM k, m
"""


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips over 20 hours, flagged when also longer than 30 miles."""
    return outliers.long_trips(read_green_raw(spark, data_dir), _green_seconds())


IMPLAUSIBLE_TRIPS_SQL = f"""
SELECT *, {_SECONDS_SQL} / 3600.0 AS trip_duration_hours, coalesce(trip_distance > 30, false) AS long_distance
FROM green_trips WHERE {_SECONDS_SQL} > 72000
"""


def add_duration_features(trips: DataFrame, pickup, dropoff) -> DataFrame:
    seconds = duration_seconds(pickup, dropoff)
    return trips.withColumn("trip_duration_seconds", seconds.cast("bigint")) \
        .withColumn("trip_duration_hours", duration_hours(F.col("trip_duration_seconds"))) \
        .withColumn("trip_duration_minutes", minutes_past_hour(F.col("trip_duration_seconds")))


def trip_duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in seconds and hours, and minutes past the whole hour."""
    return add_duration_features(read_green_raw(spark, data_dir), green_pickup(), green_dropoff())


TRIP_DURATION_FEATURES_SQL = f"""
SELECT *, {_SECONDS_SQL} AS trip_duration_seconds, {_SECONDS_SQL} / 3600.0 AS trip_duration_hours,
  ((({_SECONDS_SQL}) % 3600 + 3600) % 3600) / 60.0 AS trip_duration_minutes
FROM green_trips
"""


def add_calendar_features(trips: DataFrame, pickup) -> DataFrame:
    return trips.withColumn("week_number", sunday_week(pickup)) \
        .withColumn("date_range", date_range_text(pickup)) \
        .withColumn("day_type", range_day_type(pickup))


def green_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-based week number, seven-day date range text and day type."""
    return add_calendar_features(read_green_raw(spark, data_dir), green_pickup())


GREEN_CALENDAR_FEATURES_SQL = f"""
WITH t AS (SELECT *, CAST({_PICKUP_SQL} AS DATE) AS __d FROM green_trips)
SELECT * EXCLUDE (__d), CAST(strftime(__d, '%U') AS INTEGER) AS week_number,
  strftime(__d, '%Y-%m-%d') || ' to ' || strftime(__d + INTERVAL 6 DAY, '%Y-%m-%d') AS date_range,
  CASE WHEN __d IS NULL THEN NULL
       WHEN dayofweek(__d) IN (0, 6) OR dayofweek(__d + INTERVAL 6 DAY) IN (0, 6) THEN 'Weekend'
       ELSE 'Normal day' END AS day_type
FROM t
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five category columns replaced by one boolean column per observed value."""
    trips = read_green_raw(spark, data_dir)
    vocab = encoding.fit_vocabularies(trips, schemas.GREEN_ONE_HOT_COLUMNS)
    return encoding.one_hot(trips, vocab)


ZONE_COLUMNS = ("pu_location", "do_location")


def zone_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long zone lookup: per zone column, each distinct zone and its sorted code."""
    return encoding.sorted_codes(read_green_raw(spark, data_dir), ZONE_COLUMNS)


ZONE_LABEL_LOOKUP_SQL = """
WITH v AS (SELECT DISTINCT 'pu_location' AS column_name, pu_location AS original_value FROM green_trips
           WHERE pu_location IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'do_location', do_location FROM green_trips WHERE do_location IS NOT NULL)
SELECT column_name, original_value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY original_value) - 1 AS INTEGER) AS imputed_value
FROM v
"""


def missing_coordinate_rows(spark: SparkSession) -> DataFrame:
    """Lookup rows stating that a missing coordinate pair is recorded as -1."""
    return spark.createDataFrame(
        [("pu_coordinates", "NaN", -1), ("do_coordinates", "NaN", -1)],
        "column_name string, original_value string, imputed_value int")


def zone_lookup_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long zone lookup plus how unresolved coordinates are encoded."""
    return zone_label_lookup(spark, data_dir).unionByName(missing_coordinate_rows(spark))


ZONE_LOOKUP_WITH_MISSING_SQL = ZONE_LABEL_LOOKUP_SQL + """
UNION ALL SELECT 'pu_coordinates', 'NaN', CAST(-1 AS INTEGER)
UNION ALL SELECT 'do_coordinates', 'NaN', CAST(-1 AS INTEGER)
"""

_GAZETTEER_SQL = """z AS (SELECT Location, Latitude, Longitude, row_number() OVER () AS rn FROM zones),
g AS (SELECT Location, arg_max(Latitude, rn) AS latitude, arg_max(Longitude, rn) AS longitude
      FROM z GROUP BY Location)"""


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate pair per location, the row stored last winning."""
    return geo.latest_coordinates(read_zones(spark, data_dir), INPUT_ORDER)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct zone of either column that the gazetteer resolves."""
    return geo.resolve_locations(read_green_raw(spark, data_dir), gazetteer(spark, data_dir), ZONE_COLUMNS)


RESOLVE_LOCATIONS_SQL = f"""
WITH {_GAZETTEER_SQL},
v AS (SELECT pu_location AS location FROM green_trips UNION SELECT do_location FROM green_trips)
SELECT v.location, latitude, longitude FROM v JOIN g ON v.location = g.Location
"""

COORDINATE_COLUMNS = {"pu_location": "pu_coordinates", "do_location": "do_coordinates"}


def enrich_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.add_coordinates(read_green_raw(spark, data_dir), gazetteer(spark, data_dir),
                               COORDINATE_COLUMNS)


def coordinates_with_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip coordinates with (-1, -1) where a zone cannot be resolved."""
    enriched = enrich_coordinates(spark, data_dir)
    return enriched.withColumns({c: impute.coordinates_sentinel(F.col(c))
                                 for c in COORDINATE_COLUMNS.values()})


GREEN_ENRICH_COORDINATES_SQL = f"""
WITH {_GAZETTEER_SQL}
SELECT t.*, CASE WHEN gp.Location IS NULL THEN NULL ELSE {{'latitude': gp.latitude, 'longitude': gp.longitude}} END
  AS pu_coordinates,
  CASE WHEN gd.Location IS NULL THEN NULL ELSE {{'latitude': gd.latitude, 'longitude': gd.longitude}} END
  AS do_coordinates
FROM green_trips t LEFT JOIN g gp ON t.pu_location = gp.Location LEFT JOIN g gd ON t.do_location = gd.Location
"""

COORDINATES_WITH_SENTINEL_SQL = f"""
SELECT * REPLACE (coalesce(pu_coordinates, {{'latitude': -1.0::DOUBLE, 'longitude': -1.0::DOUBLE}}) AS pu_coordinates,
                  coalesce(do_coordinates, {{'latitude': -1.0::DOUBLE, 'longitude': -1.0::DOUBLE}}) AS do_coordinates)
FROM ({GREEN_ENRICH_COORDINATES_SQL})
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row occurring more than once, with its number of surplus copies."""
    return dedup.duplicate_report(read_green_raw(spark, data_dir))


DUPLICATE_REPORT_SQL = f"""
SELECT {_COLS}, CAST(count(*) - 1 AS BIGINT) AS extra_copies FROM green_trips
GROUP BY ALL HAVING count(*) > 1
"""


def treat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier stage of the green job on its own, over green trips with
    parsed times: deletions, fence replacements fitted on the rows that reach
    them, toll cap, totals. An unreadable time is null and deletes no trip."""
    from taxilens.plans.green_ingest import parse_green_times
    from taxilens.plans.green_rules import OUTLIERS, GreenFit, apply_rules

    treated = apply_rules(parse_green_times(read_green_raw(spark, data_dir)), GreenFit(), OUTLIERS)
    return treated.withColumn("trip_duration_minutes", minutes_past_hour(duration_seconds(F.col(schemas.GREEN_PICKUP), F.col(schemas.GREEN_DROPOFF))))


def _fenced_sql(column: str, q: str, swapped: bool = False) -> str:
    low, high = (f"{q}[4]", f"{q}[1]") if swapped else (f"{q}[1]", f"{q}[4]")
    return (f"CASE WHEN {column} < {q}[2] - 2.5 * ({q}[3] - {q}[2]) - 1e-9 THEN {low} "
            f"WHEN {column} > {q}[3] + 2.5 * ({q}[3] - {q}[2]) + 1e-9 THEN {high} ELSE {column} END AS {column}")


_PROBS = "[0.1, 0.25, 0.75, 0.9]"

TREAT_OUTLIERS_SQL = f"""
WITH t AS (SELECT * REPLACE ({_PICKUP_SQL} AS lpep_pickup_datetime, {_DROPOFF_SQL} AS lpep_dropoff_datetime)
           FROM green_trips),
s1 AS (SELECT * FROM t WHERE NOT coalesce(passenger_count > 6, false)),
q1 AS (SELECT quantile_cont(trip_distance, {_PROBS}) AS qd FROM s1),
s2 AS (SELECT s1.* REPLACE ({_fenced_sql("trip_distance", "qd")}) FROM s1, q1),
s3 AS (SELECT * FROM (
         SELECT *, CAST(epoch(lpep_dropoff_datetime) - epoch(lpep_pickup_datetime) AS BIGINT) AS __secs
         FROM s2 WHERE NOT coalesce(fare_amount > 200, false))
       WHERE NOT coalesce(fare_amount > 0 AND trip_distance = 0 AND __secs = 0, false)),
q3 AS (SELECT quantile_cont(fare_amount, {_PROBS}) AS qf, quantile_cont(extra, {_PROBS}) AS qe,
              quantile_cont(tip_amount, {_PROBS}) AS qt,
              quantile_cont(CASE WHEN tolls_amount <= 50 THEN tolls_amount END, 0.5) AS mt FROM s3),
s4 AS (SELECT s3.* EXCLUDE (__secs) REPLACE ({_fenced_sql("fare_amount", "qf")},
                                              {_fenced_sql("extra", "qe", swapped=True)},
                                              {_fenced_sql("tip_amount", "qt")}),
              ((__secs % 3600 + 3600) % 3600) / 60.0 AS trip_duration_minutes
       FROM s3, q3),
s5 AS (SELECT s4.* REPLACE (CASE WHEN tolls_amount > 10 THEN q3.mt ELSE tolls_amount END AS tolls_amount)
       FROM s4, q3 WHERE NOT coalesce(tolls_amount > 50, false)),
s6 AS (SELECT * FROM s5 WHERE NOT coalesce(improvement_surcharge = -0.3, false))
SELECT * REPLACE (({_SUM_SQL}) AS total_amount) FROM s6
"""
