"""Questions answered over yellow trips, and the yellow cleaning steps that
can run on their own: key de-duplication, fills, features, frequency codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import schemas
from taxilens.functions.labels import route_label
from taxilens.functions.timefns import weekend_flag
from taxilens.operators import dedup, encoding
from taxilens.operators.rows import extreme_group
from taxilens.plans.yellow_clean import add_features, fill_missing
from taxilens.sources.tables import read_yellow
from taxilens.tasks.common import count_by

PICKUP = schemas.YELLOW_PICKUP
_KEY_SQL = ", ".join(schemas.YELLOW_TRIP_KEY)


def yellow_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per payment type; a null type is counted as 'Unknown'."""
    trips = read_yellow(spark, data_dir)
    typed = trips.select(F.coalesce(F.col("payment_type"), F.lit("Unknown")).alias("payment_type"),
                         "fare_amount")
    return typed.groupBy("payment_type").agg(F.avg("fare_amount").alias("av_fare_per_type"))


YELLOW_FARE_BY_PAYMENT_SQL = """
SELECT coalesce(payment_type, 'Unknown') AS payment_type, avg(fare_amount) AS av_fare_per_type
FROM yellow_trips GROUP BY 1
"""


def yellow_distance_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of weekend (1) against weekday (0) pickups."""
    trips = read_yellow(spark, data_dir)
    return trips.groupBy(weekend_flag(F.col(PICKUP)).cast("int").alias("is_weekend")) \
        .agg(F.avg("trip_distance").alias("avg_trip_distance"))


YELLOW_DISTANCE_BY_WEEKEND_SQL = f"""
SELECT CAST(CASE WHEN dayofweek({PICKUP}) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       avg(trip_distance) AS avg_trip_distance
FROM yellow_trips GROUP BY 1
"""


def trips_by_weekday_frame(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.dayofweek(F.col(PICKUP)).cast("int").alias("day_of_week")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))


def yellow_trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day of the week, 1 = Sunday to 7 = Saturday."""
    return trips_by_weekday_frame(read_yellow(spark, data_dir))


YELLOW_TRIPS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({PICKUP}) + 1 AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips GROUP BY 1
"""


def yellow_busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day of the week with the most pickups; a tie goes to the smaller day."""
    return extreme_group(trips_by_weekday_frame(read_yellow(spark, data_dir)), "trip_count",
                         "day_of_week")


YELLOW_BUSIEST_WEEKDAY_SQL = YELLOW_TRIPS_BY_WEEKDAY_SQL + """
ORDER BY trip_count DESC, day_of_week ASC NULLS LAST LIMIT 1
"""


def yellow_large_party_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total of trips with more than two passengers; always one row."""
    trips = read_yellow(spark, data_dir)
    return trips.filter(F.col("passenger_count") > 2) \
        .agg(F.avg("total_amount").alias("mean_total_amount"))


YELLOW_LARGE_PARTY_TOTAL_SQL = """
SELECT avg(total_amount) AS mean_total_amount FROM yellow_trips WHERE passenger_count > 2
"""


def yellow_tip_by_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip for the cohorts '1' and 'more than 1', in one scan: the
    cohorts are disjoint, so a label expression replaces a union of filters."""
    trips = read_yellow(spark, data_dir)
    cohort = F.when(F.col("passenger_count") == 1, F.lit("1")) \
        .when(F.col("passenger_count") > 1, F.lit("more than 1"))
    return trips.select(cohort.alias("passenger_counts"), "tip_amount") \
        .filter(F.col("passenger_counts").isNotNull()) \
        .groupBy("passenger_counts").agg(F.avg("tip_amount").alias("avg_tip_amount"))


YELLOW_TIP_BY_PARTY_SIZE_SQL = """
SELECT CASE WHEN passenger_count = 1 THEN '1' ELSE 'more than 1' END AS passenger_counts,
       avg(tip_amount) AS avg_tip_amount
FROM yellow_trips WHERE passenger_count >= 1 GROUP BY 1
"""


def yellow_top_weekend_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent directed route on Saturdays and Sundays; the null route
    is a group, ranked after every text on a tie."""
    trips = read_yellow(spark, data_dir).filter(F.dayofweek(F.col(PICKUP)).isin(1, 7))
    routes = trips.select(route_label(F.col("pu_location"), F.col("do_location")).alias("route"))
    return extreme_group(count_by(routes, "route", name="count"), "count", "route")


YELLOW_TOP_WEEKEND_ROUTE_SQL = f"""
SELECT pu_location || ' to ' || do_location AS route, CAST(count(*) AS BIGINT) AS count
FROM yellow_trips WHERE dayofweek({PICKUP}) IN (0, 6)
GROUP BY 1 ORDER BY count DESC, route ASC NULLS LAST LIMIT 1
"""


def yellow_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per trip key (null equal to null): the first in input order."""
    from taxilens.sources.tables import INPUT_ORDER

    return dedup.drop_key_duplicates(read_yellow(spark, data_dir, keep_order=True),
                                     schemas.YELLOW_TRIP_KEY, INPUT_ORDER)


YELLOW_KEY_DEDUP_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS __rn FROM yellow_trips)
SELECT {", ".join(schemas.YELLOW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY __rn) AS __k FROM t) WHERE __k = 1
"""


def yellow_key_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys, and rows that repeat another row's key."""
    return dedup.key_duplicate_count(read_yellow(spark, data_dir), schemas.YELLOW_TRIP_KEY)


YELLOW_KEY_DUPLICATE_COUNT_SQL = f"""
WITH k AS (SELECT count(*) AS n FROM yellow_trips GROUP BY {_KEY_SQL})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows FROM k
"""


def yellow_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null passengers and extra become 0, null payment types 'Unknown'."""
    return fill_missing(read_yellow(spark, data_dir))


YELLOW_FILL_MISSING_SQL = """
SELECT * REPLACE (coalesce(passenger_count, 0.0) AS passenger_count, coalesce(extra, 0.0) AS extra,
                  coalesce(payment_type, 'Unknown') AS payment_type)
FROM yellow_trips
"""


def yellow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in total minutes, weekend flag and ISO week number."""
    return add_features(read_yellow(spark, data_dir))


YELLOW_FEATURES_SQL = f"""
SELECT *, (epoch(tpep_dropoff_datetime) - epoch({PICKUP})) / 60.0 AS trip_duration_minutes,
  CAST(CASE WHEN dayofweek({PICKUP}) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(weekofyear({PICKUP}) AS INTEGER) AS week_number
FROM yellow_trips
"""


def yellow_frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked codes of the five indexed columns, in long form, after
    null payment types become 'Unknown'."""
    trips = read_yellow(spark, data_dir).fillna({"payment_type": "Unknown"})
    return encoding.frequency_codes(trips, schemas.YELLOW_INDEXED_COLUMNS)


YELLOW_FREQUENCY_CODES_SQL = """
WITH t AS (SELECT * REPLACE (coalesce(payment_type, 'Unknown') AS payment_type) FROM yellow_trips),
v AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM t GROUP BY {c}"
    for c in schemas.YELLOW_INDEXED_COLUMNS) + """)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, n DESC, value) - 1 AS DOUBLE)
    AS code,
  CAST(n AS BIGINT) AS trip_count
FROM v
"""


def fleet_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean tip per fleet and payment type.

    Each fleet is aggregated on its own (partial aggregation before the
    shuffle) and the two small results are stacked.
    """
    from taxilens.sources.tables import read_green_raw

    def summary(trips: DataFrame, fleet: str) -> DataFrame:
        return trips.groupBy("payment_type").agg(
            F.count(F.lit(1)).cast("bigint").alias("trip_count"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg("tip_amount").alias("mean_tip")) \
            .select(F.lit(fleet).alias("fleet"), "payment_type", "trip_count", "mean_fare", "mean_tip")

    return summary(read_green_raw(spark, data_dir), "green") \
        .unionByName(summary(read_yellow(spark, data_dir), "yellow"))


FLEET_PAYMENT_SUMMARY_SQL = """
SELECT 'green' AS fleet, payment_type, CAST(count(*) AS BIGINT) AS trip_count,
       avg(fare_amount) AS mean_fare, avg(tip_amount) AS mean_tip FROM green_trips GROUP BY payment_type
UNION ALL
SELECT 'yellow', payment_type, CAST(count(*) AS BIGINT), avg(fare_amount), avg(tip_amount)
FROM yellow_trips GROUP BY payment_type
"""
