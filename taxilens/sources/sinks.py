"""Sinks: Parquet and CSV files, report tables and the warehouse.

Writes replace their target, but for builds, which are added beside earlier ones. Every write goes through Spark's commit
protocol, so a reader never sees a half-written output as complete and a
failed job can simply be rerun.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import config
from taxilens.functions.names import quoted
from taxilens.sources.csv_form import CSV_FILE_ROWS, CSV_FORM, CSV_READ
from taxilens.sources.fs import child_names, is_committed, remove_own_folder


def flatten_for_files(df: DataFrame) -> DataFrame:
    """Makes a frame writable as CSV or over JDBC: struct fields become
    `<struct>_<field>` columns (coordinate structs become `pu_latitude` and so
    on) and day-time intervals become whole seconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            prefix = f.name.replace("_coordinates", "")
            cols += [F.col(quoted(f.name))[s.name].alias(f"{prefix}_{s.name}") for s in f.dataType.fields]
        elif isinstance(f.dataType, T.DayTimeIntervalType):
            cols.append(F.col(quoted(f.name)).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(quoted(f.name)))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, partition_by=None, replace_partitions_only=False) -> None:
    """Writes Parquet, replacing the target (or, with `replace_partitions_only`,
    only the partitions present in `df`)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes CSV with a header that loses nothing: null is an empty field, empty text is `""`,
    and commas, quotes, line breaks and outer spaces stay as they are. No file holds more than
    `CSV_FILE_ROWS` rows, since a CSV file with line breaks in its fields is read by one task."""
    flatten_for_files(df).write.mode("overwrite").options(**CSV_FORM, emptyValue='""', maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads back what `write_csv` wrote."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def report_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{config.output_root(spark, data_dir)}/reports/{name}"


def write_report_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Writes a report as a Parquet table and returns the table as stored."""
    spark = df.sparkSession
    path = report_path(spark, data_dir, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def add_build(df: DataFrame, path: str) -> str:
    """Writes `df` as a new build, a folder of its own under `path`, and returns that folder.
    Earlier builds stay, so whoever reads one is not disturbed."""
    folder = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def latest_build(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished build under `path`, if there is any."""
    names = sorted((n for n in child_names(spark, path) if re.match(r"\d{20}-", n)), reverse=True)
    return next((f"{path}/{n}" for n in names if is_committed(spark, f"{path}/{n}")), None)


def materialize_once(spark: SparkSession, path: str, build) -> tuple[DataFrame, bool]:
    """Reuses the newest finished build under `path`, else builds and stores one.

    A build is finished once its `_SUCCESS` marker exists, which is checked before anything is
    computed. Jobs that build at the same time write to folders of their own. Returns the stored
    output and whether it was built.
    """
    folder = latest_build(spark, path)
    built = folder is None
    if built:
        folder = add_build(build(), path)
    return spark.read.parquet(folder), built


class Scratch:
    """Intermediate tables of one job, as Parquet in a new folder under the checkpoint folder.

    Used in a `with` block, at whose end the folder is removed. Frames that read it must be
    written before that.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{config.checkpoint_base(spark)}/scratch-{uuid.uuid4().hex}"
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        if self.tables:
            remove_own_folder(self.spark, self.root)

    def keep(self, df: DataFrame) -> DataFrame:
        """Stores the frame and returns it as stored."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class Warehouse:
    """Named tables replaced or created as a unit.

    With `taxilens.warehouse.url` set, tables go to that database over JDBC
    (credentials from `taxilens.warehouse.user` / `.password` / `.driver`).
    Otherwise each table is a Parquet folder under the output root's
    `warehouse/` folder, and a table exists once its write has committed.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.url = spark.conf.get(config.WAREHOUSE_URL_KEY, None) or None
        self.root = f"{config.output_root(spark, data_dir)}/warehouse"

    def _properties(self) -> dict[str, str]:
        props = {}
        for key, name in ((config.WAREHOUSE_USER_KEY, "user"),
                          (config.WAREHOUSE_PASSWORD_KEY, "password"),
                          (config.WAREHOUSE_DRIVER_KEY, "driver")):
            value = self.spark.conf.get(key, None)
            if value:
                props[name] = value
        return props

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        if self.url:
            try:
                self.spark.read.jdbc(self.url, f"(SELECT * FROM {name} WHERE 1 = 0) t",
                                     properties=self._properties()).schema
                return True
            except Exception:
                return False
        return is_committed(self.spark, self.path(name))

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Drops and recreates the table with `df`'s rows; returns it as stored."""
        if self.url:
            flatten_for_files(df).write.mode("overwrite").option("truncate", False) \
                .jdbc(self.url, name, properties=self._properties())
        else:
            write_parquet(df, self.path(name))
        return self.read(name)

    def create_if_absent(self, df: DataFrame, name: str) -> tuple[DataFrame, bool]:
        """Creates the table only when it does not exist. Returns the table's
        content and whether it was created; an existing table is reported
        and left unchanged."""
        if self.exists(name):
            print(f"table {name} already exists; left unchanged")
            return self.read(name), False
        if self.url:
            flatten_for_files(df).write.mode("errorifexists") \
                .jdbc(self.url, name, properties=self._properties())
        else:
            # The commit marker appears only when every task has finished, so
            # a failed creation leaves no table that `exists` would accept.
            write_parquet(df, self.path(name))
        return self.read(name), True

    def read(self, name: str) -> DataFrame:
        if self.url:
            return self.spark.read.jdbc(self.url, name, properties=self._properties())
        return self.spark.read.parquet(self.path(name))
