"""Declared layouts of the trip tables and the column groups the jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

# The six amounts that make up a trip's total, in the order they are summed.
MONEY_COMPONENTS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge",
)
TOTAL = "total_amount"

# Green trips as exported: times are text in this format.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"
YELLOW_PICKUP = "tpep_pickup_datetime"
YELLOW_DROPOFF = "tpep_dropoff_datetime"

GREEN_RAW_SCHEMA = T.StructType([
    T.StructField("vendor", T.StringType()),
    T.StructField(GREEN_PICKUP, T.StringType()),
    T.StructField(GREEN_DROPOFF, T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("rate_type", T.StringType()),
    T.StructField("pu_location", T.StringType()),
    T.StructField("do_location", T.StringType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("trip_type", T.StringType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])
GREEN_COLUMNS = tuple(GREEN_RAW_SCHEMA.fieldNames())

GREEN_TYPED_SCHEMA = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name in (GREEN_PICKUP, GREEN_DROPOFF)
                  else f.dataType)
    for f in GREEN_RAW_SCHEMA.fields
])

YELLOW_SCHEMA = T.StructType([
    T.StructField("vendor", T.StringType()),
    T.StructField(YELLOW_PICKUP, T.TimestampNTZType()),
    T.StructField(YELLOW_DROPOFF, T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("rate_type", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pu_location", T.StringType()),
    T.StructField("do_location", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])
YELLOW_COLUMNS = tuple(YELLOW_SCHEMA.fieldNames())

ZONES_SCHEMA = T.StructType([
    T.StructField("Location", T.StringType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
])

COORDINATE_TYPE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The yellow de-duplication key: one trip per pickup and drop-off time and zone
# and distance.
YELLOW_TRIP_KEY = (YELLOW_PICKUP, "pu_location", YELLOW_DROPOFF, "do_location", "trip_distance")

# Category columns the green job one-hot encodes, in encoding order.
GREEN_ONE_HOT_COLUMNS = ("vendor", "trip_type", "payment_type", "rate_type", "store_and_fwd_flag")

# Category columns the yellow job indexes by frequency, in indexing order.
YELLOW_INDEXED_COLUMNS = ("rate_type", "store_and_fwd_flag", "pu_location", "do_location",
                          "payment_type")

# Category columns whose value frequencies the green profile reports.
GREEN_CATEGORY_COLUMNS = ("vendor", "store_and_fwd_flag", "rate_type", "pu_location",
                          "do_location", "payment_type", "trip_type")

# Columns that are always empty in the monthly exports.
GREEN_EMPTY_COLUMNS = ("ehail_fee", "congestion_surcharge")
YELLOW_EMPTY_COLUMNS = ("congestion_surcharge", "airport_fee")

# Columns the outlier stage fits fences for.
FENCED_COLUMNS = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                  "tolls_amount", "improvement_surcharge")

# Bookkeeping columns start with this prefix; operators never treat them as data.
INTERNAL_PREFIX = "_"


def data_columns(schema: T.StructType) -> list[str]:
    """Names of the data columns, leaving out bookkeeping columns."""
    return [f.name for f in schema.fields if not f.name.startswith(INTERNAL_PREFIX)]


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of the numeric data columns."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.NumericType) and not f.name.startswith(INTERNAL_PREFIX)]


def double_columns(schema: T.StructType) -> list[str]:
    """Names of the floating-point data columns."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            and not f.name.startswith(INTERNAL_PREFIX)]


def string_columns(schema: T.StructType) -> list[str]:
    """Names of the text data columns."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.StringType) and not f.name.startswith(INTERNAL_PREFIX)]
