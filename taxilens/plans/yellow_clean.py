"""The yellow cleaning job.

Normalize names, keep one row per trip key, drop the always-empty columns,
fill nulls, add duration and calendar features, and replace five categories
by frequency-ranked codes. Outputs: the cleaned table (Parquet), the wide
value-and-code lookup (CSV) and both as warehouse tables.

The key de-duplication is the one shuffle over trips. Its result is
checkpointed, so fitting the codes, applying them and building the lookup
all read it instead of shuffling again. The code table has one row per
distinct value; it is joined by broadcast only when its measured size is
within the broadcast bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import config, schemas
from taxilens.functions.names import normalize_names
from taxilens.functions.timefns import duration_seconds, iso_week, total_minutes, weekend_flag
from taxilens.operators import dedup, encoding
from taxilens.sources.sinks import Scratch, Warehouse, read_csv_output, write_csv, write_parquet
from taxilens.sources.tables import INPUT_ORDER, read_yellow

PICKUP = schemas.YELLOW_PICKUP
DROPOFF = schemas.YELLOW_DROPOFF
FILLS = {"passenger_count": 0.0, "extra": 0.0, "payment_type": "Unknown"}
INDEX_SUFFIX = "_indexed"
CLEAN_TABLE = "yellow_trips_clean"
LOOKUP_TABLE = "yellow_lookup"


def fill_missing(df: DataFrame) -> DataFrame:
    """Null passengers and extra become 0, null payment type 'Unknown';
    empty strings stay."""
    return df.fillna({c: v for c, v in FILLS.items() if c in df.columns})


def add_features(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """trip_duration_minutes (total minutes), is_weekend and ISO week_number."""
    seconds = duration_seconds(F.col(pickup), F.col(dropoff))
    return df.withColumns({"trip_duration_minutes": total_minutes(seconds).cast("double"),
                           "is_weekend": weekend_flag(F.col(pickup)).cast("int"),
                           "week_number": iso_week(F.col(pickup)).cast("int")})


def features_frame(raw: DataFrame) -> DataFrame:
    """Everything before indexing: renamed, key-deduplicated (the first row
    in input order when `raw` carries it), empty columns dropped, filled,
    with features."""
    named = normalize_names(raw)
    order = INPUT_ORDER if INPUT_ORDER in named.columns else None
    kept = dedup.drop_key_duplicates(named, schemas.YELLOW_TRIP_KEY, order)
    return add_features(fill_missing(kept.drop(*schemas.YELLOW_EMPTY_COLUMNS)))


def codes_for(df: DataFrame, columns=schemas.YELLOW_INDEXED_COLUMNS) -> DataFrame:
    """(column_name, value, code, trip_count) fitted on `df`."""
    return encoding.frequency_codes(df, columns)


def index_columns(df: DataFrame, codes: DataFrame, columns=schemas.YELLOW_INDEXED_COLUMNS) -> DataFrame:
    """Adds `<column>_indexed` for each column; unseen values and null get the
    column's count of distinct non-null values."""
    return encoding.apply_frequency_codes(df, codes, columns, INDEX_SUFFIX)


def clean_yellow(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cleaned, indexed_with_values, codes).

    `cleaned` has the originals replaced by their codes; the middle frame
    keeps both, for the wide lookup.
    """
    config.checkpoint_dir(raw.sparkSession)
    base = features_frame(raw).checkpoint(eager=True)
    codes = codes_for(base).checkpoint(eager=True)
    both = index_columns(base, codes)
    cleaned = both.drop(*schemas.YELLOW_INDEXED_COLUMNS)
    return cleaned, both, codes


def wide_lookup(indexed: DataFrame, columns=schemas.YELLOW_INDEXED_COLUMNS) -> DataFrame:
    """Distinct combinations of the (value, code) pairs, computed by executors."""
    return encoding.wide_lookup(indexed, [(c, c + INDEX_SUFFIX) for c in columns])


def yellow_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    root = f"{config.output_root(spark, data_dir)}/yellow"
    return {name: f"{root}/{name}" for name in ("clean", "lookup_csv", "lookup_long_csv")}


def run_yellow_job(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleans, writes Parquet and the lookup CSV, replaces both warehouse
    tables. Returns (cleaned, lookup) as stored in the warehouse."""
    paths = yellow_paths(spark, data_dir)
    cleaned, both, _ = clean_yellow(read_yellow(spark, data_dir, keep_order=True))
    write_parquet(cleaned, paths["clean"])
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.replace(spark.read.parquet(paths["clean"]), CLEAN_TABLE)
    stored_lookup = warehouse.replace(wide_lookup(both), LOOKUP_TABLE)
    write_csv(stored_lookup, paths["lookup_csv"])
    return stored, stored_lookup


def yellow_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned yellow table as stored in the warehouse."""
    return run_yellow_job(spark, data_dir)[0]


def yellow_wide_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds only the wide (value, code) lookup of the cleaned yellow table,
    writes it as the lookup CSV and warehouse table, and returns it as stored."""
    paths = yellow_paths(spark, data_dir)
    _, both, _ = clean_yellow(read_yellow(spark, data_dir, keep_order=True))
    stored = Warehouse(spark, data_dir).replace(wide_lookup(both), LOOKUP_TABLE)
    write_csv(stored, paths["lookup_csv"])
    return stored


def yellow_clean_lookup_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value-and-code lookup of the cleaned yellow table in long form, written as CSV and read back."""
    with Scratch(spark) as scratch:
        kept = scratch.keep(features_frame(read_yellow(spark, data_dir, keep_order=True)).select(*schemas.YELLOW_INDEXED_COLUMNS))
        codes = codes_for(kept)
        path = yellow_paths(spark, data_dir)["lookup_long_csv"]
        write_csv(codes, path)
    return read_csv_output(spark, path, codes.schema)


def _code_sql(column: str) -> str:
    return (f"c_{column} AS (SELECT {column} AS v, row_number() OVER (ORDER BY {column} IS NULL, "
            f"count(*) DESC, {column}) - 1 AS code FROM f GROUP BY {column})")


_KEPT = [c for c in schemas.YELLOW_COLUMNS
         if c not in schemas.YELLOW_EMPTY_COLUMNS and c not in schemas.YELLOW_INDEXED_COLUMNS]
_FILLED = [f"coalesce({c}, {v!r}) AS {c}" if isinstance(v, str) else f"coalesce({c}, {v}) AS {c}"
           for c, v in FILLS.items()]

YELLOW_CLEAN_JOB_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS __rn FROM yellow_trips),
k AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(schemas.YELLOW_TRIP_KEY)} ORDER BY __rn) AS __k
  FROM t) WHERE __k = 1),
f AS (SELECT * EXCLUDE ({", ".join(FILLS)}, __k, __rn), {", ".join(_FILLED)} FROM k),
{", ".join(_code_sql(c) for c in schemas.YELLOW_INDEXED_COLUMNS)}
SELECT {", ".join("f." + c for c in _KEPT)},
  (epoch(f.{DROPOFF}) - epoch(f.{PICKUP})) / 60.0 AS trip_duration_minutes,
  CAST(CASE WHEN dayofweek(f.{PICKUP}) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(weekofyear(f.{PICKUP}) AS INTEGER) AS week_number,
  {", ".join(f"CAST(c_{c}.code AS DOUBLE) AS {c}_indexed" for c in schemas.YELLOW_INDEXED_COLUMNS)}
FROM f {" ".join(f"LEFT JOIN c_{c} ON f.{c} IS NOT DISTINCT FROM c_{c}.v" for c in schemas.YELLOW_INDEXED_COLUMNS)}
"""

YELLOW_WIDE_LOOKUP_SQL = YELLOW_CLEAN_JOB_SQL.split("\nSELECT ")[0] + f"""
SELECT DISTINCT {", ".join(f"f.{c}, CAST(c_{c}.code AS DOUBLE) AS {c}_indexed"
                          for c in schemas.YELLOW_INDEXED_COLUMNS)}
FROM f {" ".join(f"LEFT JOIN c_{c} ON f.{c} IS NOT DISTINCT FROM c_{c}.v" for c in schemas.YELLOW_INDEXED_COLUMNS)}
"""

YELLOW_CLEAN_LOOKUP_LONG_SQL = YELLOW_CLEAN_JOB_SQL.split("\nSELECT ")[0] + "\nSELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, CAST(code AS DOUBLE) AS code, "
    f"(SELECT count(*) FROM f WHERE f.{c} IS NOT DISTINCT FROM v) AS trip_count FROM c_{c}"
    for c in schemas.YELLOW_INDEXED_COLUMNS) + ")\n"
