"""Questions about both fleets together: zone balance, missing gazetteer entries, column sizes, what
drives tips, daily revenue, and a code book that both fleets share.

Trips are scanned once per table and aggregated before they are joined or put in order, so a zone
or day with a large share of all trips costs no task more than its aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import config, schemas
from taxilens.operators import encoding
from taxilens.operators.dedup import drop_exact_duplicates
from taxilens.operators.joins import exclude_rows
from taxilens.operators.profiling import column_cardinality
from taxilens.plans.yellow_clean import FILLS, INDEX_SUFFIX
from taxilens.sources.sinks import add_build
from taxilens.sources.tables import read_green_raw, read_yellow, read_zones
from taxilens.tasks.common import green_dropoff, green_pickup
from taxilens.tasks.yellow_reports import yellow_frequency_codes

_GREEN_PICKUP_SQL = "try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')"
_GREEN_DROPOFF_SQL = "try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')"


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and running surplus per zone and clock hour, both fleets together.

    An end of a trip without zone or readable time is left out; its other end counts. The running
    sum is taken over a zone's hours, not over its trips.
    """
    def ends(trips: DataFrame, pickup: Column, dropoff: Column) -> DataFrame:
        hour = lambda time: F.date_trunc("hour", time).cast("timestamp_ntz")
        return trips.select(F.inline(F.array(
            F.struct(F.col("pu_location").alias("zone"), hour(pickup).alias("hour_start"), F.lit(1).alias("out"), F.lit(0).alias("back")),
            F.struct(F.col("do_location").alias("zone"), hour(dropoff).alias("hour_start"), F.lit(0).alias("out"), F.lit(1).alias("back")))))

    both = ends(read_green_raw(spark, data_dir), green_pickup(), green_dropoff()) \
        .union(ends(read_yellow(spark, data_dir), F.col(schemas.YELLOW_PICKUP), F.col(schemas.YELLOW_DROPOFF)))
    hours = both.where("zone is not null and hour_start is not null").groupBy("zone", "hour_start") \
        .agg(F.sum("out").alias("departures"), F.sum("back").alias("arrivals"))
    so_far = Window.partitionBy("zone").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


ZONE_FLOW_BALANCE_SQL = f"""
WITH ends AS (
  SELECT pu_location AS zone, date_trunc('hour', {_GREEN_PICKUP_SQL}) AS hour_start, 1 AS d, 0 AS a FROM green_trips
  UNION ALL SELECT do_location, date_trunc('hour', {_GREEN_DROPOFF_SQL}), 0, 1 FROM green_trips
  UNION ALL SELECT pu_location, date_trunc('hour', tpep_pickup_datetime), 1, 0 FROM yellow_trips
  UNION ALL SELECT do_location, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM yellow_trips),
hours AS (SELECT zone, hour_start, sum(d) AS departures, sum(a) AS arrivals FROM ends
          WHERE zone IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL)
SELECT *, sum(arrivals - departures) OVER (PARTITION BY zone ORDER BY hour_start) AS surplus FROM hours
"""


def zones_to_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that trips of either fleet use and the gazetteer lacks, with the trips of each fleet that have
    the zone at either end. A trip with it at both ends counts once."""
    def trips_by_zone(trips: DataFrame, green: int) -> DataFrame:
        zones = F.array_distinct(F.array("pu_location", "do_location"))
        return trips.select(F.explode(zones).alias("location"), F.lit(green).alias("g"), F.lit(1 - green).alias("y"))

    counts = trips_by_zone(read_green_raw(spark, data_dir), 1).union(trips_by_zone(read_yellow(spark, data_dir), 0)) \
        .where("location is not null").groupBy("location") \
        .agg(F.sum("g").alias("green_trip_count"), F.sum("y").alias("yellow_trip_count"))
    return exclude_rows(counts, read_zones(spark, data_dir, keep_order=False).select(F.col("Location").alias("location")), "location")


ZONES_TO_GEOCODE_SQL = """
WITH used AS (
  SELECT unnest(list_distinct([pu_location, do_location])) AS location, 1 AS g, 0 AS y FROM green_trips
  UNION ALL SELECT unnest(list_distinct([pu_location, do_location])), 0, 1 FROM yellow_trips)
SELECT location, sum(g) AS green_trip_count, sum(y) AS yellow_trip_count FROM used
WHERE location IS NOT NULL AND location NOT IN (SELECT Location FROM zones) GROUP BY location
"""


def zone_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone text of the trips with the standard spelling of its zone.

    Texts are alike if they differ only in letter case or white space. Of alike texts the gazetteer's come
    first, then the more frequent, then the smaller. Only distinct texts are compared, never trips.
    """
    def ends(trips: DataFrame) -> DataFrame:
        return trips.select(F.explode(F.array("pu_location", "do_location")).alias("zone_text"))

    used = ends(read_green_raw(spark, data_dir)).union(ends(read_yellow(spark, data_dir))).where("zone_text is not null") \
        .groupBy("zone_text").agg(F.count("*").alias("end_count"))
    listed = read_zones(spark, data_dir, keep_order=False).select(F.col("Location").alias("zone_text"), F.lit(True).alias("listed")).distinct()
    texts = used.join(listed, "zone_text", "full").withColumn(
        "alike", F.trim(F.regexp_replace(F.lower("zone_text"), r"[\s\p{Z}]+", " ")))
    best = Window.partitionBy("alike").orderBy(F.col("listed").isNull(), F.coalesce("end_count", F.lit(0)).desc(), "zone_text")
    return texts.withColumns({"zone": F.first("zone_text").over(best), "in_gazetteer": F.first("listed").over(best).isNotNull()}) \
        .where("end_count is not null").select("zone_text", "end_count", "zone", "in_gazetteer")


ZONE_SPELLING_MAP_SQL = r"""
WITH ends AS (SELECT unnest([pu_location, do_location]) AS t FROM green_trips
              UNION ALL SELECT unnest([pu_location, do_location]) FROM yellow_trips),
texts AS (SELECT t, sum(n) AS n, bool_or(g) AS g FROM (
  SELECT t, 1 AS n, false AS g FROM ends WHERE t IS NOT NULL UNION ALL SELECT Location, 0, true FROM zones) GROUP BY t),
ranked AS (SELECT *, first_value(t) OVER best AS zone, first_value(g) OVER best AS in_gazetteer FROM texts
  WINDOW best AS (PARTITION BY trim(regexp_replace(lower(t), '[\s\p{Z}]+', ' ', 'g')) ORDER BY NOT g, n DESC, t))
SELECT t AS zone_text, n AS end_count, zone, in_gazetteer FROM ranked WHERE n > 0
"""


def trip_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and the exact number of distinct values of every column of both trip tables."""
    return column_cardinality(read_green_raw(spark, data_dir), "green_trips") \
        .union(column_cardinality(read_yellow(spark, data_dir), "yellow_trips"))


TRIP_COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, {len(columns)} AS column_count, "
    f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct_count FROM {t}"
    for t, columns in (("green_trips", schemas.GREEN_COLUMNS), ("yellow_trips", schemas.YELLOW_COLUMNS)) for c in columns)


def green_by_yellow_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips with their categories as codes of the yellow code book, which is stored first.

    Null, and values that the book lacks, get the number of values that it lists for the column.
    Nothing is fitted on green trips.
    """
    book = spark.read.parquet(add_build(yellow_frequency_codes(spark, data_dir), f"{config.output_root(spark, data_dir)}/yellow/code_book"))
    green = read_green_raw(spark, data_dir).fillna({"payment_type": FILLS["payment_type"]})
    columns = schemas.YELLOW_INDEXED_COLUMNS
    return encoding.apply_frequency_codes(green, book, columns, INDEX_SUFFIX).drop(*columns)


def _code_of_green_sql(column: str) -> str:
    value = f"coalesce(g.{column}, 'Unknown')" if column == "payment_type" else f"g.{column}"
    known = f"column_name = '{column}' AND value IS NOT NULL"
    return (f"CAST(coalesce((SELECT code FROM book WHERE {known} AND value = {value}), "
            f"(SELECT count(*) FROM book WHERE {known})) AS DOUBLE) AS {column}{INDEX_SUFFIX}")


GREEN_BY_YELLOW_CODES_SQL = "WITH counts AS (" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, " + (f"coalesce({c}, 'Unknown')" if c == "payment_type" else c)
    + " AS value, count(*) AS n FROM yellow_trips GROUP BY 2" for c in schemas.YELLOW_INDEXED_COLUMNS) + f"""),
book AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS code
         FROM counts WHERE value IS NOT NULL)
SELECT {", ".join("g." + c for c in schemas.GREEN_COLUMNS if c not in schemas.YELLOW_INDEXED_COLUMNS)},
  {", ".join(map(_code_of_green_sql, schemas.YELLOW_INDEXED_COLUMNS))}
FROM green_trips g
"""


TIP_ATTRIBUTES = ("vendor", "rate_type", "pu_location", "do_location", "payment_type", "passenger_count", "pickup_hour", "pickup_weekday")


def tip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the variation in tips that each trip attribute explains, per fleet: the variation between
    the attribute's groups over that of all tips.

    One aggregation per fleet counts and sums the tips of every value of every attribute. Tips are taken as
    their difference from the fleet's mean, so that large sums do not swallow small variations.
    """
    def explained(fleet: str, trips: DataFrame, pickup: Column) -> DataFrame:
        trips = trips.where(F.col("tip_amount").isNotNull() & ~F.isnan("tip_amount")) \
            .withColumns({"pickup_hour": F.hour(pickup), "pickup_weekday": F.dayofweek(pickup)})
        mean = trips.agg(F.avg("tip_amount")).first()[0] or 0.0
        pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in TIP_ATTRIBUTES])
        groups = trips.select((F.col("tip_amount") - mean).alias("d"), F.inline(pairs)).groupBy("attribute", "value") \
            .agg(F.count("*").alias("n"), F.sum("d").alias("s"), F.sum(F.col("d") * F.col("d")).alias("q"))
        n = F.sum("n")
        between = F.sum(F.col("s") * F.col("s") / F.col("n")) - F.sum("s") * F.sum("s") / n
        whole = F.sum("q") - F.sum("s") * F.sum("s") / n
        shares = groups.groupBy("attribute").agg(n.alias("trip_count"), F.count("*").alias("group_count"),
                                                 F.when(whole > 0, F.least(F.greatest(between / whole, F.lit(0.0)), F.lit(1.0))).alias("explained_share"))
        names = spark.createDataFrame([(fleet, a) for a in TIP_ATTRIBUTES], "fleet string, attribute string")
        return names.join(F.broadcast(shares), "attribute", "left").select(
            "fleet", "attribute", F.coalesce("trip_count", F.lit(0)).alias("trip_count"), F.coalesce("group_count", F.lit(0)).alias("group_count"),
            "explained_share")

    return explained("green", read_green_raw(spark, data_dir), green_pickup()) \
        .union(explained("yellow", read_yellow(spark, data_dir), F.col(schemas.YELLOW_PICKUP)))


def _tip_driver_sql(fleet: str, attribute: str) -> str:
    pickup = _GREEN_PICKUP_SQL if fleet == "green" else schemas.YELLOW_PICKUP
    value = {"pickup_hour": f"hour({pickup})", "pickup_weekday": f"dayofweek({pickup})"}.get(attribute, attribute)
    return f"""SELECT '{fleet}' AS fleet, '{attribute}' AS attribute, coalesce(sum(n), 0) AS trip_count, count(*) AS group_count,
  CASE WHEN any_value(v) > 0 THEN sum(n * (m - a) * (m - a)) / any_value(v) END AS explained_share
FROM (SELECT {value} AS k, count(*) AS n, avg(tip_amount) AS m FROM {fleet}_trips WHERE NOT isnan(tip_amount) GROUP BY 1),
  (SELECT avg(tip_amount) AS a, var_pop(tip_amount) * count(*) AS v FROM {fleet}_trips WHERE NOT isnan(tip_amount))"""


TIP_DRIVERS_SQL = "\nUNION ALL\n".join(_tip_driver_sql(f, a) for f in ("green", "yellow") for a in TIP_ATTRIBUTES)


def green_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each operator earned per pickup day, refunds set against the trips that they cancel.

    Repeated rows count once. A negative row is a refund if some charge equals it but for signs, else it
    is unexplained. Charges and refunds meet in one aggregation over the sign-free row.
    """
    rows = drop_exact_duplicates(read_green_raw(spark, data_dir)).where("total_amount != 0 and not isnan(total_amount)")
    numbers = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)}
    key = [(F.abs(F.col(c)) + 0.0 if c in numbers else F.col(c)).alias(c) for c in rows.columns]
    # Of rows equal but for signs, only their numbers of charges and of negative rows matter.
    alike = rows.select(*key, (F.col("total_amount") > 0).alias("charge")).groupBy(*rows.columns) \
        .agg(F.count_if("charge").alias("charges"), F.count_if(~F.col("charge")).alias("negatives"))
    refunds = F.when(F.col("charges") > 0, F.col("negatives")).otherwise(0)
    kinds = {"charge": ("charged", F.col("charges")), "refund": ("refunded", refunds), "unexplained": ("unexplained", F.col("negatives") - refunds)}
    sums = reduce(lambda found, k: found + [F.sum(kinds[k][1]).alias(f"{k}_count"), F.sum(kinds[k][1] * F.col("total_amount")).alias(kinds[k][0])],
                  kinds, [])
    return alike.groupBy("vendor", F.to_date(green_pickup()).alias("pickup_date")).agg(*sums) \
        .withColumn("net_revenue", F.col("charged") - F.col("refunded"))


_SIGN_FREE_SQL = ", ".join(f"abs({f.name}) AS {f.name}" if isinstance(f.dataType, T.DoubleType) else f.name
                           for f in schemas.GREEN_RAW_SCHEMA.fields)
GREEN_DAILY_REVENUE_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM green_trips),
charges AS (SELECT DISTINCT {_SIGN_FREE_SQL} FROM once WHERE total_amount > 0),
kinds AS (
  SELECT vendor, lpep_pickup_datetime, total_amount AS amount, 'c' AS kind FROM once WHERE total_amount > 0
  UNION ALL SELECT n.vendor, n.lpep_pickup_datetime, n.total_amount,
    CASE WHEN EXISTS (SELECT 1 FROM charges c WHERE {" AND ".join(f"c.{c} IS NOT DISTINCT FROM n.{c}" for c in schemas.GREEN_COLUMNS)}) THEN 'r' ELSE 'u' END
  FROM (SELECT {_SIGN_FREE_SQL} FROM once WHERE total_amount < 0) n)
SELECT vendor, CAST({_GREEN_PICKUP_SQL} AS DATE) AS pickup_date,
  count(*) FILTER (WHERE kind = 'c') AS charge_count, coalesce(sum(amount) FILTER (WHERE kind = 'c'), 0) AS charged,
  count(*) FILTER (WHERE kind = 'r') AS refund_count, coalesce(sum(amount) FILTER (WHERE kind = 'r'), 0) AS refunded,
  count(*) FILTER (WHERE kind = 'u') AS unexplained_count, coalesce(sum(amount) FILTER (WHERE kind = 'u'), 0) AS unexplained,
  charged - refunded AS net_revenue
FROM kinds GROUP BY ALL
"""
