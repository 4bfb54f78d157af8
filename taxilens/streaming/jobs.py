"""Streaming ingest and live counts.

* `run_green_ingest`: raw green files with a declared schema, typed, with a
  quarantine for rows whose times do not parse.
* `run_yellow_dedup`: yellow files into a table holding one row per trip key.
  Seen keys live in the state store (RocksDB when the session selects it),
  so late rows of any age are still recognised as repeats.
* `run_zone_hour_counts`: pickups per zone and clock hour. No watermark, so
  late rows still count. Each batch writes the rows whose counts changed,
  and every so many batches a snapshot of the whole table; the current table
  is the latest snapshot overlaid, per key, with the rows of later batches.

Each `run_*` function processes what is available and stops (trigger
`availableNow`), which is also how a scheduled incremental job runs; a
long-running deployment passes another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import config, schemas
from taxilens.plans.green_ingest import STATUS, read_typed, triaged_green
from taxilens.sources.tables import GREEN_TRIPS, YELLOW_TRIPS, stream_reader, table_path

BATCH_COLUMN = "batch_id"


def stream_locations(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of one stream over one data set."""
    dataset = config.dataset_name(data_dir)
    out = f"{config.output_root(spark, data_dir)}/streams/{name}"
    checkpoint = f"{config.checkpoint_base(spark)}/streams/{dataset}/{name}"
    return out, checkpoint


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Writes one micro-batch into its own `batch_id=` folders, replacing an
    earlier attempt of the same batch."""
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by, BATCH_COLUMN).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_green_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Streams raw green files into `out/status=typed` and
    `out/status=quarantine`, each batch written once."""
    raw = stream_reader(spark, source, schemas.GREEN_RAW_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(triaged_green(batch), out, batch_id, partition_by=[STATUS])

    query = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()
    _run(query)


def run_yellow_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Streams yellow files into `out`, appending only keys not seen before.

    Every key seen stays in state, so a repeat is dropped however late it arrives.
    """
    trips = stream_reader(spark, source, schemas.YELLOW_SCHEMA, max_files_per_trigger)
    first = trips.dropDuplicates(list(schemas.YELLOW_TRIP_KEY))
    query = first.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", out) \
        .trigger(**(trigger or {"availableNow": True})).start()
    _run(query)


def zone_hour_counts_stream(trips: DataFrame) -> DataFrame:
    """Running pickups per (pu_location, clock hour)."""
    hour = F.window(F.col(schemas.YELLOW_PICKUP), "1 hour").start
    return trips.groupBy(F.col("pu_location"), hour.alias("window_start")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))


SNAPSHOT_EVERY = 50


def run_zone_hour_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None,
                         snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Streams yellow files. Each batch writes the counts it changed under
    `out/updates`; every `snapshot_every` batches the current table is also
    written under `out/snapshots`, so reading it never has to go through the
    whole history."""
    counts = zone_hour_counts_stream(stream_reader(spark, source, schemas.YELLOW_SCHEMA,
                                                   max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/updates", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            snapshot = current_zone_hour_counts(batch.sparkSession, out, up_to=batch_id)
            write_batch(snapshot, f"{out}/snapshots", batch_id)

    query = counts.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()
    _run(query)


_COUNTS_SCHEMA = T.StructType([T.StructField("pu_location", T.StringType()),
                               T.StructField("window_start", T.TimestampNTZType()),
                               T.StructField("trip_count", T.LongType()),
                               T.StructField(BATCH_COLUMN, T.LongType())])


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    from taxilens.sources.fs import child_names

    prefix = BATCH_COLUMN + "="
    return sorted(int(n[len(prefix):]) for n in child_names(spark, path) if n.startswith(prefix))


def current_zone_hour_counts(spark: SparkSession, out: str, up_to: int | None = None) -> DataFrame:
    """The count table as of the last batch (or batch `up_to`): the latest
    snapshot, then per key the row of the latest later batch."""
    snapshots = [b for b in _batch_ids(spark, f"{out}/snapshots") if up_to is None or b <= up_to]
    base = snapshots[-1] if snapshots else -1
    updates = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{out}/updates") \
        if _batch_ids(spark, f"{out}/updates") else spark.createDataFrame([], _COUNTS_SCHEMA)
    later = updates.filter(F.col(BATCH_COLUMN) > base)
    if up_to is not None:
        later = later.filter(F.col(BATCH_COLUMN) <= up_to)
    if snapshots:
        later = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{out}/snapshots") \
            .filter(F.col(BATCH_COLUMN) == base).unionByName(later)
    return later.groupBy("pu_location", "window_start").agg(
        F.max_by("trip_count", BATCH_COLUMN).cast("bigint").alias("trip_count"))


def stream_green_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed green trips ingested as a stream (quarantine kept beside it)."""
    out, checkpoint = stream_locations(spark, data_dir, "green_ingest")
    run_green_ingest(spark, table_path(data_dir, GREEN_TRIPS), out, checkpoint)
    return read_typed(spark, out, extra=[T.StructField(BATCH_COLUMN, T.LongType())])


def stream_yellow_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips ingested as a stream, one row per trip key."""
    out, checkpoint = stream_locations(spark, data_dir, "yellow_dedup")
    run_yellow_dedup(spark, table_path(data_dir, YELLOW_TRIPS), out, checkpoint)
    return spark.read.schema(schemas.YELLOW_SCHEMA).parquet(out)


def stream_zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and clock hour, maintained as trip files arrive."""
    out, checkpoint = stream_locations(spark, data_dir, "zone_hour_counts")
    run_zone_hour_counts(spark, table_path(data_dir, YELLOW_TRIPS), out, checkpoint)
    return current_zone_hour_counts(spark, out)


STREAM_ZONE_HOUR_COUNTS_SQL = """
SELECT pu_location, date_trunc('hour', tpep_pickup_datetime) AS window_start,
       CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips GROUP BY 1, 2
"""
