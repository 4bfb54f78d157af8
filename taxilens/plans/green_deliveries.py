"""Cleaning green trips delivery by delivery: the cleaned table itself, a fit stored for later
deliveries, and an account of what every rule does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import schemas
from taxilens.operators import dedup
from taxilens.plans.green_clean import clean_typed, with_flags
from taxilens.plans.green_ingest import quarantined_green, type_green
from taxilens.plans.green_load import green_paths
from taxilens.plans.green_rules import GreenFit, trace_rules
from taxilens.sources.sinks import Scratch, add_build
from taxilens.sources.tables import INPUT_ORDER, read_green_raw

CLEANED_COLUMNS = [c for c in schemas.GREEN_COLUMNS if c not in schemas.GREEN_EMPTY_COLUMNS] + [
    "trip_duration_seconds", "trip_duration_hours", "trip_duration_minutes", "week_number", "date_range", "day_type",
    "pickup_loc_encoded", "dropoff_loc_encoded"]
LATER_FROM = "2023-03-16 00:00:00"


def green_clean_job_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned green trips with their categories as text. Beside them, the job stores the trips with
    unreadable times, the cleaned table with true/false columns, and the zone lookup."""
    paths, fit = green_paths(spark, data_dir), GreenFit()
    raw = read_green_raw(spark, data_dir, keep_order=True)
    add_build(quarantined_green(raw.drop(INPUT_ORDER)), paths["quarantine"])
    with Scratch(spark) as scratch:
        cleaned = clean_typed(type_green(raw), fit, keep=scratch.keep).select(*CLEANED_COLUMNS)
        stored = spark.read.parquet(add_build(cleaned, paths["trips"]))
        add_build(fit.codes, paths["lookup"])
    add_build(with_flags(stored, fit), paths["clean"])
    return stored


def store_fit(spark: SparkSession, typed: DataFrame, path: str) -> str:
    """Cleans a delivery for the sake of its fitted values and stores them as a new version under `path`;
    returns its folder."""
    fit = GreenFit()
    with Scratch(spark) as scratch:
        clean_typed(typed, fit, keep=scratch.keep)
        return add_build(fit.to_table(spark), path)


def clean_with_stored_fit(spark: SparkSession, typed: DataFrame, fitted: str) -> DataFrame:
    """Cleans a delivery with the values stored in folder `fitted`; nothing is fitted on it, so no trip's
    result depends on other trips but for repeats and refunds. Lazy, without intermediate tables."""
    fit = GreenFit.from_table(spark.read.parquet(fitted))
    return clean_typed(typed, fit, keep=lambda df: df).select(*CLEANED_COLUMNS)


def green_clean_later_trips(spark: SparkSession, data_dir: str, later_from: str = LATER_FROM) -> DataFrame:
    """Fits the cleaning on the trips picked up before `later_from`, stores the fit, and cleans all other
    trips with it."""
    paths = green_paths(spark, data_dir)
    raw = read_green_raw(spark, data_dir, keep_order=True)
    add_build(quarantined_green(raw.drop(INPUT_ORDER)), paths["quarantine"])
    typed, later = type_green(raw), F.col(schemas.GREEN_PICKUP) >= F.lit(later_from).cast("timestamp_ntz")
    fitted = store_fit(spark, typed.where(~later), paths["fit"])
    return spark.read.parquet(add_build(clean_with_stored_fit(spark, typed.where(later), fitted), paths["later"]))


def green_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips entering, leaving and changed at each of the thirteen steps of the green cleaning."""
    raw = read_green_raw(spark, data_dir, keep_order=True)
    typed = type_green(raw)
    with Scratch(spark) as scratch:
        base = scratch.keep(dedup.drop_refund_mirrors(typed, INPUT_ORDER)).drop(INPUT_ORDER)
        kept = base.count()
        rows = [(r.rule, r.rows_out, r.rows_changed) for r in trace_rules(base, GreenFit()).orderBy("step").collect()]
    n_typed = typed.count()
    steps = [("ingest", n_typed, 0), ("refund mirrors", kept, 0), *rows]
    entering = [raw.count(), *(out for _, out, _ in steps)]
    return spark.createDataFrame([(i, rule, n, out, changed) for i, ((rule, out, changed), n) in enumerate(zip(steps, entering), 1)],
                                 "step int, rule string, rows_in bigint, rows_out bigint, rows_changed bigint")
