"""Table profiles of the raw trip tables: column types and null counts,
missing percentages, numeric and categorical summaries, value frequencies,
missingness explanations, skewness and empty columns.

Each profile is a fixed number of aggregations however many columns it
covers, so its cost does not grow with the width of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens import schemas
from taxilens.operators import encoding, profiling, repair
from taxilens.sources.tables import read_green_raw, read_yellow

# Pairs (missing column, related column) whose joint frequencies explain
# why values are missing.
MISSINGNESS_PAIRS = (
    ("passenger_count", "trip_type"), ("passenger_count", "rate_type"),
    ("passenger_count", "store_and_fwd_flag"), ("extra", "store_and_fwd_flag"),
    ("extra", "pu_location"), ("payment_type", "vendor"),
)


def green_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type, non-null and null counts and row count per green column."""
    return profiling.column_profile(read_green_raw(spark, data_dir))


GREEN_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"CAST(count({f.name}) AS BIGINT) AS non_null_count, "
    f"CAST(count(*) - count({f.name}) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM green_trips" for f in schemas.GREEN_RAW_SCHEMA.fields)


def yellow_missing_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 x (null, or empty text) / rows, per yellow column."""
    return profiling.missing_percentage(read_yellow(spark, data_dir))


def _missing_sql(name: str, kind: str) -> str:
    test = f"{name} IS NULL OR {name} = ''" if kind == "string" else f"{name} IS NULL"
    return (f"SELECT '{name}' AS \"column\", CASE WHEN count(*) = 0 THEN NULL ELSE "
            f"100.0 * count(*) FILTER (WHERE {test}) / count(*) END AS percentage_missing FROM yellow_trips")


YELLOW_MISSING_PERCENTAGE_SQL = "\nUNION ALL\n".join(
    _missing_sql(f.name, f.dataType.simpleString()) for f in schemas.YELLOW_SCHEMA.fields)


def green_double_columns() -> list[str]:
    return [f.name for f in schemas.GREEN_RAW_SCHEMA.fields if f.dataType.simpleString() == "double"]


def green_text_columns() -> list[str]:
    return [f.name for f in schemas.GREEN_RAW_SCHEMA.fields if f.dataType.simpleString() == "string"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per double column."""
    return profiling.describe_numeric(read_green_raw(spark, data_dir), green_double_columns())


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM green_trips"
    for c in green_double_columns())


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its frequency per text column."""
    return profiling.describe_categorical(read_green_raw(spark, data_dir), green_text_columns())


DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  CAST((SELECT count({c}) FROM green_trips) AS BIGINT) AS count,
  CAST((SELECT count(DISTINCT {c}) FROM green_trips) AS BIGINT) AS "unique",
  (SELECT {c} FROM green_trips WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT CAST(count(*) AS BIGINT) FROM green_trips WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, {c} LIMIT 1) AS freq""" for c in green_text_columns())


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null value of each green category column."""
    return encoding.value_counts(read_green_raw(spark, data_dir), schemas.GREEN_CATEGORY_COLUMNS)


CATEGORICAL_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS trip_count "
    f"FROM green_trips WHERE {c} IS NOT NULL GROUP BY {c}" for c in schemas.GREEN_CATEGORY_COLUMNS)


def missingness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among rows missing one field, the frequency of each value of another."""
    return profiling.missingness_breakdown(read_green_raw(spark, data_dir), MISSINGNESS_PAIRS)


MISSINGNESS_BREAKDOWN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS missing_column, '{b}' AS by_column, CAST({b} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS trip_count FROM green_trips WHERE {m} IS NULL AND {b} IS NOT NULL "
    f"GROUP BY {b}" for m, b in MISSINGNESS_PAIRS)


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted sample skewness per double column."""
    return profiling.skewness_report(read_green_raw(spark, data_dir), green_double_columns())


def _skew_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
  ELSE sqrt(n * (n - 1)) / (n - 2) * m3 / pow(m2, 1.5) END AS skewness
FROM (SELECT n, m2, m3 FROM (
  SELECT CAST(count({c}) AS DOUBLE) AS n,
         avg(pow({c} - (SELECT avg({c}) FROM green_trips), 2)) AS m2,
         avg(pow({c} - (SELECT avg({c}) FROM green_trips), 3)) AS m3
  FROM green_trips WHERE {c} IS NOT NULL))"""


SKEWNESS_REPORT_SQL = "\nUNION ALL\n".join(_skew_sql(c) for c in green_double_columns())


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which green and yellow columns hold no value at all."""
    return repair.empty_column_flags(read_green_raw(spark, data_dir), "green_trips").unionByName(
        repair.empty_column_flags(read_yellow(spark, data_dir), "yellow_trips"))


DROP_ALL_NULL_COLUMNS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'green_trips' AS table_name, '{c}' AS column_name, count({c}) = 0 AS dropped FROM green_trips"
     for c in schemas.GREEN_COLUMNS]
    + [f"SELECT 'yellow_trips', '{c}', count({c}) = 0 FROM yellow_trips" for c in schemas.YELLOW_COLUMNS])
