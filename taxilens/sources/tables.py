"""Readers for the trip and zone tables.

A data folder holds one Parquet table per name (`<name>.parquet`, a file or a
folder of files). Readers can capture each row's place in the input (file path
and row position inside the file) at the scan, before any shuffle, for the
rules that keep the first or last row in input order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import schemas
from taxilens.functions.names import normalize_names
from taxilens.sources.csv_form import CSV_READ
from taxilens.sources.fs import is_directory

# Name of the bookkeeping column holding struct(file, row): input order.
INPUT_ORDER = "_input_order"

GREEN_TRIPS = "green_trips"
YELLOW_TRIPS = "yellow_trips"
ZONES = "zones"

# Field texts that pandas' CSV reader reads as missing by default.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def with_input_order(df: DataFrame) -> DataFrame:
    """Adds INPUT_ORDER from the scan's file metadata.

    Must be applied directly to a file scan. Ordering by the struct gives files
    in path order, then rows in stored order, whatever the split layout.
    """
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return df.select("*", order.alias(INPUT_ORDER))


def read_parquet_table(spark: SparkSession, path: str, keep_order: bool = False,
                       schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return with_input_order(df) if keep_order else df


def read_green_raw(spark: SparkSession, data_dir: str, keep_order: bool = False) -> DataFrame:
    """Raw green trips: times as text, as exported."""
    return read_parquet_table(spark, table_path(data_dir, GREEN_TRIPS), keep_order)


def read_yellow(spark: SparkSession, data_dir: str, keep_order: bool = False) -> DataFrame:
    """Raw yellow trips with typed times."""
    return read_parquet_table(spark, table_path(data_dir, YELLOW_TRIPS), keep_order)


def read_zones(spark: SparkSession, data_dir: str, keep_order: bool = True) -> DataFrame:
    """The zone gazetteer; order is kept because the last stored row wins."""
    return read_parquet_table(spark, table_path(data_dir, ZONES), keep_order)


def null_tokens_to_null(column: Column, tokens=PANDAS_NULL_TOKENS) -> Column:
    """Null when the whole field equals one of `tokens`."""
    return F.when(column.isin(*tokens), F.lit(None).cast("string")).otherwise(column)


def read_trips_csv(spark: SparkSession, path: str, columns=schemas.GREEN_COLUMNS, null_tokens=(),
                   keep_order: bool = False) -> DataFrame:
    """Reads the named columns of a trip CSV export with a header, every field as the text it is.

    Names are normalized (spaces to `_`, lower case); an export without one of the columns is an
    error. An empty field is null and a quoted empty one is empty text. Commas, quotes, backslashes,
    line breaks and outer spaces survive. Fields that equal one of `null_tokens` become null too,
    for exports made for pandas (`PANDAS_NULL_TOKENS`).
    """
    raw = spark.read.options(**CSV_READ).csv(path)
    if keep_order:
        # Splits of one file may be read by tasks in any order, so the order
        # is (file, split start, position within the read), not the id alone.
        raw = raw.select("*", F.col("_metadata.file_path").alias("__file"),
                         F.col("_metadata.file_block_start").alias("__block"),
                         F.monotonically_increasing_id().alias("__row"))
    raw = normalize_names(raw)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"the export at {path} lacks the columns {missing}")
    fields = [(null_tokens_to_null(F.col(c), null_tokens) if null_tokens else F.col(c)).alias(c) for c in columns]
    if keep_order:
        fields.append(F.struct(F.col("__file").alias("file"), F.col("__block").alias("block"),
                               F.col("__row").alias("row")).alias(INPUT_ORDER))
    return raw.select(*fields)


def stream_reader(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files of a table as they arrive.

    A table stored as a single file is streamed from its folder, restricted to
    that file name.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
