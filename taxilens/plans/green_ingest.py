"""Typing raw green trips.

The green export stores times as text. Ingest normalizes the column names,
parses both times as 'yyyy-MM-dd HH:mm:ss' into TIMESTAMP_NTZ and sends rows
whose time text is empty or malformed, unchanged, to a quarantine output, so
the typed table and the quarantine together hold every input row once. Both
outputs come from one scan: the rows are written once, partitioned by their
status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import config, schemas
from taxilens.functions.names import normalize_names
from taxilens.functions.timefns import parse_time_text
from taxilens.sources.sinks import write_parquet
from taxilens.sources.tables import read_green_raw, read_trips_csv

_PICKUP_OK = "__pickup_ok"


def times_parse(pickup: str = schemas.GREEN_PICKUP, dropoff: str = schemas.GREEN_DROPOFF) -> Column:
    """True when both time texts parse."""
    return parse_time_text(F.col(pickup)).isNotNull() & parse_time_text(F.col(dropoff)).isNotNull()


def parse_green_times(raw: DataFrame, pickup: str = schemas.GREEN_PICKUP,
                      dropoff: str = schemas.GREEN_DROPOFF) -> DataFrame:
    """Every row, with the two time columns as TIMESTAMP_NTZ; an unreadable time is null.

    Column names and order are kept (after normalization); bookkeeping
    columns such as the input order pass through.
    """
    named = normalize_names(raw)
    return named.select(*[parse_time_text(F.col(c)).alias(c) if c in (pickup, dropoff) else F.col(c)
                          for c in named.columns])


def type_green(raw: DataFrame, pickup: str = schemas.GREEN_PICKUP,
               dropoff: str = schemas.GREEN_DROPOFF) -> DataFrame:
    """The rows of `parse_green_times` whose times both parse."""
    typed = parse_green_times(raw, pickup, dropoff)
    return typed.filter(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull())


def quarantined_green(raw: DataFrame, pickup: str = schemas.GREEN_PICKUP,
                      dropoff: str = schemas.GREEN_DROPOFF) -> DataFrame:
    """The rows `type_green` leaves out, unchanged."""
    named = normalize_names(raw)
    return named.filter(~times_parse(pickup, dropoff))


NUMBER = r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
STATUS = "status"
TYPED, QUARANTINE = "typed", "quarantine"
RAW_PREFIX = "raw_"


def triaged_green(raw: DataFrame, pickup: str = schemas.GREEN_PICKUP,
                  dropoff: str = schemas.GREEN_DROPOFF) -> DataFrame:
    """Every row once, with parsed times, a `status` of 'typed' or
    'quarantine', and for quarantined rows the original time texts in
    `raw_<column>`. Writing this frame partitioned by status gives the typed
    table and the quarantine from a single scan of the input."""
    named = normalize_names(raw)
    return _triaged(named, {c: parse_time_text(F.col(c)) for c in (pickup, dropoff)}, times_parse(pickup, dropoff))


def triaged_text(raw: DataFrame) -> DataFrame:
    """`triaged_green` for rows read from CSV, where numbers are text as well. A row with a number field
    that is neither null nor a number goes to the quarantine too."""
    numbers = [f.name for f in schemas.GREEN_RAW_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]
    ok = times_parse()
    for c in numbers:
        ok = ok & (F.col(c).isNull() | F.col(c).rlike(NUMBER))
    typed = {c: parse_time_text(F.col(c)) for c in (schemas.GREEN_PICKUP, schemas.GREEN_DROPOFF)}
    return _triaged(raw, typed | {c: F.col(c).try_cast("double") for c in numbers}, ok)


def _triaged(rows: DataFrame, typed: dict[str, Column], ok: Column) -> DataFrame:
    return rows.select(
        *[F.when(ok, typed[c]).alias(c) if c in typed else F.col(c) for c in rows.columns],
        *[F.when(~ok, F.col(c)).alias(RAW_PREFIX + c) for c in typed],
        F.when(ok, F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias(STATUS))


def triaged_schema(typed_schema: T.StructType = schemas.GREEN_TYPED_SCHEMA,
                   times=(schemas.GREEN_PICKUP, schemas.GREEN_DROPOFF)) -> T.StructType:
    return T.StructType(typed_schema.fields + [T.StructField(RAW_PREFIX + c, T.StringType())
                                               for c in times])


def read_typed(spark: SparkSession, out: str, extra=()) -> DataFrame:
    """The typed rows of a triaged output folder (empty when there are none)."""
    return _read_status(spark, out, TYPED, extra).select(*schemas.GREEN_COLUMNS)


def read_quarantine(spark: SparkSession, out: str, extra=(), text: bool = False) -> DataFrame:
    """The quarantined rows of a triaged output folder, exactly as they came in; `text` for rows from CSV."""
    parsed = [f.name for f in schemas.GREEN_TYPED_SCHEMA.fields if not isinstance(f.dataType, T.StringType)] if text \
        else [schemas.GREEN_PICKUP, schemas.GREEN_DROPOFF]
    rows = _read_status(spark, out, QUARANTINE, [*extra, *(T.StructField(RAW_PREFIX + c, T.StringType()) for c in parsed[2:])])
    return rows.select(*[F.col(RAW_PREFIX + c).alias(c) if c in parsed else F.col(c) for c in schemas.GREEN_COLUMNS])


def _read_status(spark: SparkSession, out: str, status: str, extra) -> DataFrame:
    from taxilens.sources.fs import path_exists

    schema = T.StructType(triaged_schema().fields + list(extra))
    path = f"{out.rstrip('/')}/{STATUS}={status}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_path(spark: SparkSession, data_dir: str) -> str:
    return f"{config.output_root(spark, data_dir)}/green/ingest"


def ingest_green(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """One pass over the raw rows writes `out/status=typed` and
    `out/status=quarantine` as Parquet, replacing an earlier result, and
    returns the typed table as stored."""
    write_parquet(triaged_green(raw), out, partition_by=[STATUS])
    return read_typed(spark, out)


def green_ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed green trips written as Parquet; unparseable rows quarantined."""
    return ingest_green(spark, read_green_raw(spark, data_dir), ingest_path(spark, data_dir))


def ingest_green_csv(spark: SparkSession, export: str, out: str) -> DataFrame:
    """Types a CSV export of green trips and returns the typed table as stored. Rows with unreadable times
    or numbers are kept, as text, in the quarantine (`read_quarantine` with `text=True`)."""
    write_parquet(triaged_text(read_trips_csv(spark, export)), out, partition_by=[STATUS])
    return read_typed(spark, out)


GREEN_INGEST_TYPED_SQL = """
SELECT * REPLACE (
  try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
  try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime)
FROM green_trips
WHERE try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
