"""File-system checks through Hadoop's FileSystem, so they work on any store
the cluster can read (local disk, HDFS, object stores)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop_path, fs


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished: its `_SUCCESS` marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside `path` (none when it is absent)."""
    hadoop_path, fs = _path_and_fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def version(spark: SparkSession, path: str) -> str:
    """A checksum over the names, sizes and times of the files at `path`; it changes with the input."""
    hadoop_path, fs = _path_and_fs(spark, path)
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself created in this run."""
    hadoop_path, fs = _path_and_fs(spark, path)
    fs.delete(hadoop_path, True)
