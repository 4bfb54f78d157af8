"""Shared fixtures: one local Spark session for the whole run, writing only
into a fresh temporary folder, and the folder of the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    run_dir = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", str(run_dir / "warehouse"))
               .config("spark.checkpoint.dir", str(run_dir / "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out_dir(spark, tmp_path) -> str:
    """A fresh output root for one test."""
    spark.conf.set("taxilens.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.unset("taxilens.output.dir")
