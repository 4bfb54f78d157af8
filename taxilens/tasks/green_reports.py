"""Questions answered over raw green trips: fares, tips, tolls, distances,
routes and demand by zone, hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.labels import known_label, route_label
from taxilens.functions.money import money_label
from taxilens.functions.timefns import range_day_type
from taxilens.operators.geo import latest_coordinates
from taxilens.operators.joins import bounded_broadcast
from taxilens.operators.profiling import top_per_group
from taxilens.operators.rows import extreme_group, top_groups
from taxilens.sources.sinks import write_report_table
from taxilens.sources.tables import INPUT_ORDER, read_green_raw, read_zones
from taxilens.tasks.common import count_by, green_pickup, mean_by

# Payment types and trip types the labels recognise, spelled as in the data
# ('Uknown' is the data's own spelling).
PAYMENT_LABELS = ("Cash", "Credit card", "No charge", "Dispute", "Uknown")
TRIP_TYPE_LABELS = ("Dispatch", "Street-hail", "Unknown")

# DuckDB expression for the strict pickup-time parse used by the SQL below.
_PICKUP_SQL = "try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')"


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 trips with the largest distance (a top-k, not a sort)."""
    trips = read_green_raw(spark, data_dir)
    return trips.filter(F.col("trip_distance").isNotNull()) \
        .orderBy(F.col("trip_distance").desc()).limit(20)


LONGEST_TRIPS_SQL = """
SELECT * FROM green_trips WHERE trip_distance IS NOT NULL
ORDER BY trip_distance DESC LIMIT 20
"""


def fare_by_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per payment label; unrecognised and missing types are 'Other'."""
    trips = read_green_raw(spark, data_dir)
    labelled = trips.select(known_label(F.col("payment_type"), PAYMENT_LABELS).alias("payment_type"),
                            "fare_amount")
    return mean_by(labelled, "payment_type", "fare_amount", "average_fare_amount")


FARE_BY_PAYMENT_LABEL_SQL = """
SELECT CASE WHEN payment_type IN ('Cash', 'Credit card', 'No charge', 'Dispute', 'Uknown')
            THEN payment_type ELSE 'Other' END AS payment_type,
       avg(fare_amount) AS average_fare_amount
FROM green_trips GROUP BY 1
"""


def _tip_by_zone_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_green_raw(spark, data_dir)
    return mean_by(trips, "pu_location", "tip_amount", "average_tip_amount", drop_null_keys=False)


def best_tip_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone with the highest mean tip (null zone is a group, ranked after texts)."""
    return extreme_group(_tip_by_zone_with_nulls(spark, data_dir), "average_tip_amount", "pu_location")


BEST_TIP_ZONE_SQL = """
SELECT pu_location, avg(tip_amount) AS average_tip_amount FROM green_trips
GROUP BY pu_location ORDER BY average_tip_amount DESC NULLS LAST, pu_location ASC NULLS LAST LIMIT 1
"""


def worst_tip_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone with the lowest mean tip; a null mean ranks last."""
    return extreme_group(_tip_by_zone_with_nulls(spark, data_dir), "average_tip_amount", "pu_location",
                         descending=False)


WORST_TIP_ZONE_SQL = """
SELECT pu_location, avg(tip_amount) AS average_tip_amount FROM green_trips
GROUP BY pu_location ORDER BY average_tip_amount ASC NULLS LAST, pu_location ASC NULLS LAST LIMIT 1
"""


def top_weekend_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent drop-off zone among 'Weekend' pickups (Saturday, Sunday and,
    by the seven-day range rule, Monday)."""
    trips = read_green_raw(spark, data_dir)
    weekend = trips.filter(range_day_type(green_pickup()) == "Weekend")
    return extreme_group(count_by(weekend, "do_location"), "trip_count", "do_location")


TOP_WEEKEND_DESTINATION_SQL = f"""
WITH t AS (SELECT do_location, CAST({_PICKUP_SQL} AS DATE) AS d FROM green_trips)
SELECT do_location, CAST(count(*) AS BIGINT) AS trip_count FROM t
WHERE d IS NOT NULL AND (dayofweek(d) IN (0, 6) OR dayofweek(d + INTERVAL 6 DAY) IN (0, 6))
GROUP BY do_location ORDER BY trip_count DESC, do_location ASC NULLS LAST LIMIT 1
"""


def longest_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip type with the highest mean distance; unrecognised or missing types are 'Other'."""
    trips = read_green_raw(spark, data_dir)
    labelled = trips.select(known_label(F.col("trip_type"), TRIP_TYPE_LABELS).alias("trip_type"),
                            "trip_distance")
    means = mean_by(labelled, "trip_type", "trip_distance", "average_trip_distance")
    return extreme_group(means, "average_trip_distance", "trip_type")


LONGEST_TRIP_TYPE_SQL = """
SELECT CASE WHEN trip_type IN ('Dispatch', 'Street-hail', 'Unknown') THEN trip_type ELSE 'Other' END
         AS trip_type,
       avg(trip_distance) AS average_trip_distance
FROM green_trips GROUP BY 1 ORDER BY average_trip_distance DESC NULLS LAST, trip_type LIMIT 1
"""


def afternoon_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of pickups from 16:00:00 to 17:59:59; always one row."""
    trips = read_green_raw(spark, data_dir)
    return trips.filter(F.hour(green_pickup()).between(16, 17)) \
        .agg(F.avg("fare_amount").alias("average_fare_amount"))


AFTERNOON_FARE_SQL = f"""
SELECT avg(fare_amount) AS average_fare_amount FROM green_trips
WHERE hour({_PICKUP_SQL}) BETWEEN 16 AND 17
"""


def _day_hour(trips: DataFrame) -> DataFrame:
    ts = green_pickup()
    return trips.select(F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
                        "trip_distance", "fare_amount").filter(F.col("day").isNotNull())


def distance_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per (day of month, pickup hour), long form."""
    return mean_by(_day_hour(read_green_raw(spark, data_dir)), ["day", "hour"], "trip_distance",
                   "mean_trip_distance")


DISTANCE_BY_DAY_HOUR_SQL = f"""
SELECT CAST(day({_PICKUP_SQL}) AS INTEGER) AS day, CAST(hour({_PICKUP_SQL}) AS INTEGER) AS hour,
       avg(trip_distance) AS mean_trip_distance
FROM green_trips WHERE {_PICKUP_SQL} IS NOT NULL GROUP BY 1, 2
"""


def fare_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-hour matrix of mean fare, columns h0..h23 always present."""
    hours = list(range(24))
    matrix = _day_hour(read_green_raw(spark, data_dir)).groupBy("day") \
        .pivot("hour", hours).agg(F.avg("fare_amount"))
    return matrix.select("day", *[F.col(str(h)).cast("double").alias(f"h{h}") for h in hours])


FARE_BY_DAY_HOUR_SQL = f"""
SELECT CAST(day({_PICKUP_SQL}) AS INTEGER) AS day,
       {", ".join(f"avg(fare_amount) FILTER (WHERE hour({_PICKUP_SQL}) = {h}) AS h{h}" for h in range(24))}
FROM green_trips WHERE {_PICKUP_SQL} IS NOT NULL GROUP BY 1
"""


def tip_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip for every pickup zone (null zones left out)."""
    return mean_by(read_green_raw(spark, data_dir), "pu_location", "tip_amount", "mean_tip")


TIP_BY_PICKUP_ZONE_SQL = """
SELECT pu_location, avg(tip_amount) AS mean_tip FROM green_trips
WHERE pu_location IS NOT NULL GROUP BY 1
"""


def top_tip_zones_frame(trips: DataFrame) -> DataFrame:
    return top_groups(mean_by(trips, "pu_location", "tip_amount", "mean_tip"), "mean_tip",
                      "pu_location", 30)


def top_tip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 pickup zones with the highest mean tip, written as a report table."""
    return write_report_table(top_tip_zones_frame(read_green_raw(spark, data_dir)), data_dir,
                              "top_tip_zones")


TOP_TIP_ZONES_SQL = """
SELECT pu_location, avg(tip_amount) AS mean_tip FROM green_trips WHERE pu_location IS NOT NULL
GROUP BY 1 ORDER BY mean_tip DESC NULLS LAST, pu_location LIMIT 30
"""


def distance_by_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total (0 when no distance is known) and mean distance per trip type."""
    trips = read_green_raw(spark, data_dir).filter(F.col("trip_type").isNotNull())
    return trips.groupBy("trip_type").agg(
        F.coalesce(F.sum("trip_distance"), F.lit(0.0)).alias("total_distance"),
        F.avg("trip_distance").alias("mean_distance"))


DISTANCE_BY_TRIP_TYPE_SQL = """
SELECT trip_type, coalesce(sum(trip_distance), 0.0::DOUBLE) AS total_distance,
       avg(trip_distance) AS mean_distance
FROM green_trips WHERE trip_type IS NOT NULL GROUP BY 1
"""


def tolls_by_dropoff_top15_frame(trips: DataFrame) -> DataFrame:
    return top_groups(mean_by(trips, "do_location", "tolls_amount", "mean_tolls"), "mean_tolls",
                      "do_location", 15)


def tolls_by_dropoff_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 drop-off zones with the highest mean tolls, written as a report table."""
    return write_report_table(tolls_by_dropoff_top15_frame(read_green_raw(spark, data_dir)),
                              data_dir, "tolls_by_dropoff_top15")


TOLLS_BY_DROPOFF_TOP15_SQL = """
SELECT do_location, avg(tolls_amount) AS mean_tolls FROM green_trips WHERE do_location IS NOT NULL
GROUP BY 1 ORDER BY mean_tolls DESC NULLS LAST, do_location LIMIT 15
"""


def tolls_by_pickup_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 pickup zones with the highest mean tolls."""
    trips = read_green_raw(spark, data_dir)
    return top_groups(mean_by(trips, "pu_location", "tolls_amount", "mean_tolls"), "mean_tolls",
                      "pu_location", 15)


TOLLS_BY_PICKUP_TOP15_SQL = """
SELECT pu_location, avg(tolls_amount) AS mean_tolls FROM green_trips WHERE pu_location IS NOT NULL
GROUP BY 1 ORDER BY mean_tolls DESC NULLS LAST, pu_location LIMIT 15
"""


def locate_top_groups(ranked: DataFrame, gazetteer: DataFrame, zone: str) -> DataFrame:
    """Attaches coordinates to an already limited ranking; zones the gazetteer
    lacks are dropped after the limit, so fewer rows may remain."""
    coords = bounded_broadcast(gazetteer)
    return ranked.join(coords, ranked[zone] == coords["location"], "inner").drop("location")


def toll_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 drop-off zones by mean tolls with coordinates and a dollar caption."""
    top = tolls_by_dropoff_top15_frame(read_green_raw(spark, data_dir))
    gazetteer = latest_coordinates(read_zones(spark, data_dir), INPUT_ORDER)
    located = locate_top_groups(top, gazetteer, "do_location")
    return located.select("do_location", "mean_tolls",
                          F.col("coordinates.latitude").alias("latitude"),
                          F.col("coordinates.longitude").alias("longitude"),
                          money_label(F.col("mean_tolls")).alias("label"))


TOLL_HOTSPOTS_SQL = """
WITH top AS (
  SELECT do_location, avg(tolls_amount) AS mean_tolls FROM green_trips
  WHERE do_location IS NOT NULL GROUP BY 1 ORDER BY mean_tolls DESC NULLS LAST, do_location LIMIT 15),
z AS (SELECT Location, Latitude, Longitude, row_number() OVER () AS rn FROM zones),
g AS (SELECT Location, arg_max(Latitude, rn) AS latitude, arg_max(Longitude, rn) AS longitude
      FROM z GROUP BY Location)
SELECT do_location, mean_tolls, latitude, longitude, printf('$%.2f', round(round(mean_tolls, 9)::DECIMAL(38, 9), 2)) AS label
FROM top JOIN g ON top.do_location = g.Location
"""


def distance_by_pickup_hour_frame(trips: DataFrame, pickup) -> DataFrame:
    hourly = trips.select(F.hour(pickup).alias("hours"), "trip_distance") \
        .filter(F.col("hours").isNotNull())
    return hourly.groupBy("hours").agg(F.avg("trip_distance").alias("trip_distance")).orderBy("hours")


def distance_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per pickup hour, in hour order, written as a report table."""
    frame = distance_by_pickup_hour_frame(read_green_raw(spark, data_dir), green_pickup())
    return write_report_table(frame, data_dir, "distance_by_pickup_hour")


DISTANCE_BY_PICKUP_HOUR_SQL = f"""
SELECT CAST(hour({_PICKUP_SQL}) AS INTEGER) AS hours, avg(trip_distance) AS trip_distance
FROM green_trips WHERE {_PICKUP_SQL} IS NOT NULL GROUP BY 1
"""


def route_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed route '<pickup> to <dropoff>'; the null route is a group."""
    trips = read_green_raw(spark, data_dir)
    routes = trips.select(route_label(F.col("pu_location"), F.col("do_location")).alias("route"))
    return count_by(routes, "route")


ROUTE_TRIP_COUNTS_SQL = """
SELECT pu_location || ' to ' || do_location AS route, CAST(count(*) AS BIGINT) AS trip_count
FROM green_trips GROUP BY 1
"""


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct drop-off zones per pickup zone (HyperLogLog++,
    about 1% relative error, mergeable across tasks)."""
    trips = read_green_raw(spark, data_dir).filter(
        F.col("pu_location").isNotNull() & F.col("do_location").isNotNull())
    return trips.groupBy("pu_location").agg(
        F.approx_count_distinct("do_location", rsd=0.01).cast("bigint").alias("destinations"))


def negative_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a negative fare per payment type (null types left out)."""
    trips = read_green_raw(spark, data_dir).filter(F.col("fare_amount") < 0)
    return count_by(trips, "payment_type", drop_null_keys=True)


NEGATIVE_FARE_BY_PAYMENT_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
WHERE fare_amount < 0 AND payment_type IS NOT NULL GROUP BY 1
"""


def peak_extra_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four busiest pickup hours among trips with extra 1.0, and with 0.5."""
    trips = read_green_raw(spark, data_dir)
    hourly = trips.filter(F.col("extra").isin(1.0, 0.5)) \
        .select("extra", F.hour(green_pickup()).alias("hour")).filter(F.col("hour").isNotNull())
    counts = count_by(hourly, ["extra", "hour"])
    return top_per_group(counts, "extra", "trip_count", "hour", 4)


PEAK_EXTRA_HOURS_SQL = f"""
WITH c AS (
  SELECT extra, CAST(hour({_PICKUP_SQL}) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trip_count
  FROM green_trips WHERE extra IN (1.0, 0.5) AND {_PICKUP_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT extra, hour, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY extra ORDER BY trip_count DESC, hour) AS r FROM c)
WHERE r <= 4
"""


def distance_by_day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-hour matrix of mean distance, columns h0..h23 always present."""
    hours = list(range(24))
    matrix = _day_hour(read_green_raw(spark, data_dir)).groupBy("day") \
        .pivot("hour", hours).agg(F.avg("trip_distance"))
    return matrix.select("day", *[F.col(str(h)).cast("double").alias(f"h{h}") for h in hours])


DISTANCE_BY_DAY_HOUR_MATRIX_SQL = f"""
SELECT CAST(day({_PICKUP_SQL}) AS INTEGER) AS day,
       {", ".join(f"avg(trip_distance) FILTER (WHERE hour({_PICKUP_SQL}) = {h}) AS h{h}" for h in range(24))}
FROM green_trips WHERE {_PICKUP_SQL} IS NOT NULL GROUP BY 1
"""


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green pickups per pickup zone and clock hour (null zone is a group)."""
    trips = read_green_raw(spark, data_dir)
    at = green_pickup()
    # Not date_trunc: it passes through the session's time zone, where an hour may be missing.
    past_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.second(at))
    hourly = trips.select("pu_location", (at - past_hour).alias("window_start")).filter(F.col("window_start").isNotNull())
    return count_by(hourly, ["pu_location", "window_start"])


ZONE_HOUR_DEMAND_SQL = f"""
SELECT pu_location, date_trunc('hour', {_PICKUP_SQL}) AS window_start, CAST(count(*) AS BIGINT) AS trip_count
FROM green_trips WHERE {_PICKUP_SQL} IS NOT NULL GROUP BY 1, 2
"""


def green_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty partition of the green scan: a check for uneven
    splits before heavy jobs run."""
    from taxilens.operators.profiling import partition_profile

    return partition_profile(read_green_raw(spark, data_dir))
