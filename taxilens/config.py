"""Session settings and the locations the jobs write to.

Every job that writes takes its output folder from the session, so the same
code runs on a laptop and on a cluster whose warehouse lives on shared storage.
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Session keys understood by the library.
OUTPUT_DIR_KEY = "taxilens.output.dir"
BROADCAST_MAX_ROWS_KEY = "taxilens.broadcast.maxRows"
VOCABULARY_MAX_VALUES_KEY = "taxilens.encoding.maxValues"
WAREHOUSE_URL_KEY = "taxilens.warehouse.url"
WAREHOUSE_USER_KEY = "taxilens.warehouse.user"
WAREHOUSE_PASSWORD_KEY = "taxilens.warehouse.password"
WAREHOUSE_DRIVER_KEY = "taxilens.warehouse.driver"

DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
DEFAULT_VOCABULARY_MAX_VALUES = 10_000


def _conf(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    value = spark.conf.get(key, None)
    return value if value not in (None, "") else default


def broadcast_max_rows(spark: SparkSession) -> int:
    """Largest row count a dimension may have and still be broadcast."""
    return int(_conf(spark, BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))


def vocabulary_max_values(spark: SparkSession) -> int:
    """Largest vocabulary a data-dependent encoding may fit."""
    return int(_conf(spark, VOCABULARY_MAX_VALUES_KEY, str(DEFAULT_VOCABULARY_MAX_VALUES)))


def _strip_file_scheme(path: str) -> str:
    parsed = urlparse(path)
    return parsed.path if parsed.scheme == "file" else path


def output_base(spark: SparkSession) -> str:
    """Root folder for everything the jobs write.

    `taxilens.output.dir` when set, else a `taxilens` folder inside the
    session's SQL warehouse, which on a cluster sits on shared storage.
    """
    configured = _conf(spark, OUTPUT_DIR_KEY)
    if configured:
        return _strip_file_scheme(configured).rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_file_scheme(warehouse).rstrip("/") + "/taxilens"


def dataset_name(data_dir: str) -> str:
    """Name of a data set: the last element of its folder path, and a checksum of the whole
    path, so that folders of the same name elsewhere have outputs of their own."""
    path = os.path.normpath(_strip_file_scheme(data_dir))
    return f"{os.path.basename(path) or 'data'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the jobs run over one input data set."""
    return f"{output_base(spark)}/{dataset_name(data_dir)}"


def checkpoint_base(spark: SparkSession) -> str:
    """Stable reliable folder for checkpoints: `spark.checkpoint.dir` when the
    session names one (the cluster's shared folder), else `_checkpoints`
    under the output root. Stream progress lives under it, so it must not
    change between applications."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return output_base(spark) + "/_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure DataFrame checkpoints have a reliable folder and returns
    its base. A folder the context already has is kept."""
    base = checkpoint_base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def build_session(app_name: str = "taxilens", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans shuffles at run time: it coalesces small
    shuffle partitions towards 256 MB and splits skewed join partitions.
    Scans read 256 MB splits. The UI stays off, and streaming state lives in
    RocksDB, so the seen trip keys can exceed executor memory. Set
    `spark.sql.shuffle.partitions` high for the cluster (about the shuffle
    size / 200 MB); adaptive execution only ever merges partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(extra_conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
