"""Jobs and queries whose result has no single SQL statement, checked against
brute-force computations, round trips and laws over the smallest tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import schemas
from taxilens.plans import green_ingest, green_load, yellow_clean
from taxilens.sources.sinks import Warehouse, latest_build
from taxilens.streaming import jobs as streaming
from taxilens.tasks import green_cleaning as gc
from taxilens.tasks import green_reports as gr
from taxilens.tasks import yellow_reports as yr


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _pandas(small: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{small}/{name}.parquet")


def test_longest_trips_multiset_of_distances(spark, small):
    got = sorted(r["trip_distance"] for r in gr.longest_trips(spark, small).collect())
    distances = _pandas(small, "green_trips")["trip_distance"].dropna()
    assert got == sorted(distances.nlargest(20).tolist())


def test_approx_distinct_routes_close_to_exact(spark, small):
    got = {r["pu_location"]: r["destinations"] for r in gr.approx_distinct_routes(spark, small).collect()}
    trips = _pandas(small, "green_trips").dropna(subset=["pu_location", "do_location"])
    exact = trips.groupby("pu_location")["do_location"].nunique().to_dict()
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.15 * v for k, v in exact.items())


def test_approx_fences_within_rank_error(spark, small):
    trips = _pandas(small, "green_trips")
    for r in gc.approx_outlier_fences(spark, small).collect():
        values = trips[r["column_name"]].dropna().sort_values().to_numpy()
        n = len(values)
        for q, v in ((0.10, r["p10"]), (0.25, r["p25"]), (0.75, r["p75"]), (0.90, r["p90"])):
            low = (values < v).sum()
            high = (values <= v).sum()
            assert low - 0.01 * n <= q * n <= high + 0.01 * n
        assert r["lower_fence"] == pytest.approx(r["p25"] - 2.5 * (r["p75"] - r["p25"]))


def test_yellow_key_dedup_keeps_one_whole_row_per_key(spark, small):
    kept = yr.yellow_key_dedup(spark, small)
    key = list(schemas.YELLOW_TRIP_KEY)
    assert kept.count() == kept.select(F.struct(*key)).distinct().count()
    raw = spark.read.parquet(f"{small}/yellow_trips.parquet")
    whole = kept.alias("a").join(raw.distinct().alias("b"),
                                 [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in raw.columns],
                                 "left_semi")
    assert whole.count() == kept.count()
    expected = raw.select(F.struct(*key)).distinct().count()
    assert kept.count() == expected


def test_one_hot_flags(spark, small):
    out = gc.one_hot_encode(spark, small)
    for c in schemas.GREEN_ONE_HOT_COLUMNS:
        assert c not in out.columns
    assert "payment_type_Uknown" in out.columns and "vendor" not in out.columns
    flags = [c for c in out.columns if c.startswith("payment_type_")]
    raw_nulls = _pandas(small, "green_trips")["payment_type"].isna().sum()
    none_set = out.filter(~F.greatest(*[F.col(c) for c in flags])).count()
    assert none_set == raw_nulls


def test_green_clean_job_laws(spark, small, out_dir):
    cleaned = green_load.green_clean_job(spark, small)
    rows = cleaned.toPandas()
    assert rows["passenger_count"].notna().all() and (rows["passenger_count"] <= 6).all()
    assert rows["payment_type_Cash"].dtype == bool
    parts = rows[list(schemas.MONEY_COMPONENTS)].fillna(0).sum(axis=1)
    assert (abs(parts - rows["total_amount"]) < 1e-9).all()
    assert not (rows["improvement_surcharge"] == -0.3).any()
    assert (rows["fare_amount"] <= 200).all() and (rows["tolls_amount"] <= 10).all()
    assert set(rows["day_type"].unique()) <= {"Weekend", "Normal day"}
    for col in ("ehail_fee", "congestion_surcharge"):
        assert col not in rows.columns
    lookup = spark.read.parquet(latest_build(spark, green_load.green_paths(spark, small)["lookup"])).toPandas()
    pu = lookup[lookup["column_name"] == "pu_location"].set_index("original_value")["imputed_value"]
    known = rows.dropna(subset=["pu_location"])
    assert (known["pu_location"].map(pu) == known["pickup_loc_encoded"]).all()
    assert sorted(pu.tolist()) == list(range(len(pu)))


def test_green_jobs_quarantine_unreadable_times(spark, data_root, out_dir):
    trips = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{trips}/green_trips.parquet")
    unreadable = raw.filter("lpep_pickup_datetime = '' OR lpep_dropoff_datetime = ''")
    path = green_load.green_paths(spark, trips)["quarantine"]
    for job in (green_load.green_extract_clean, green_load.green_clean_job):
        before = latest_build(spark, path)
        job(spark, trips)
        assert latest_build(spark, path) != before
        stored = spark.read.parquet(latest_build(spark, path))
        assert stored.count() == unreadable.count() > 0 and stored.exceptAll(unreadable).count() == 0
    summary = {r["output"]: r["rows"] for r in green_load.green_end_to_end(spark, trips).collect()}
    assert summary["quarantine"] == unreadable.count()
    assert gc.treat_outliers(spark, trips).filter("lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL").count() > 0


def test_extract_clean_reuses_complete_output(spark, small, out_dir):
    paths = green_load.green_paths(spark, small)
    raw = spark.read.parquet(f"{small}/green_trips.parquet")
    raw = raw.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias("_input_order"))
    first, _, built = green_load.extract_clean(spark, raw, paths["clean"], paths["lookup"])
    assert built
    second, lookup, built_again = green_load.extract_clean(spark, raw, paths["clean"], paths["lookup"])
    assert not built_again
    assert first.count() == second.count()
    assert lookup.count() == second.select("pu_location").distinct().dropna().count() + \
        second.select("do_location").distinct().dropna().count()


def test_folders_of_one_name_have_their_own_outputs(spark, small, out_dir, tmp_path):
    trips = spark.read.parquet(f"{small}/green_trips.parquet")
    for folder, rows in (("a", 5), ("b", 8)):
        source = str(tmp_path / folder / "trips")
        trips.where("lpep_pickup_datetime != '' and lpep_dropoff_datetime != ''").limit(rows) \
            .write.parquet(f"{source}/green_trips.parquet")
        assert green_load.load_trips_if_absent(spark, source).count() == rows
    before = green_load.green_paths(spark, source)["clean"]
    trips.limit(9).write.mode("overwrite").parquet(f"{source}/green_trips.parquet")
    assert green_load.green_paths(spark, source)["clean"] != before


def test_warehouse_load_index_follows_input_order(spark, small, out_dir):
    stored = green_load.green_warehouse_load(spark, small).orderBy("index").toPandas()
    raw = _pandas(small, "green_trips")
    assert stored["index"].tolist() == list(range(len(raw)))
    assert stored["lpep_pickup_datetime"].tolist() == raw["lpep_pickup_datetime"].tolist()
    assert list(stored.columns) == ["index", *schemas.GREEN_COLUMNS, "pu_latitude", "pu_longitude",
                                    "do_latitude", "do_longitude"]
    again = green_load.green_warehouse_load(spark, small)
    assert again.count() == len(raw)
    lookup = Warehouse(spark, small).read(green_load.LOOKUP_TABLE)
    assert sorted(r["index"] for r in lookup.collect()) == list(range(lookup.count()))


def test_export_by_month_and_partial_rewrite(spark, small, out_dir):
    report = {(r["year"], r["month"]): r["trip_count"]
              for r in green_load.export_trips_by_month(spark, small).collect()}
    assert all(len(m) == 2 for _, m in report)
    typed = duckdb.sql(f"""SELECT count(*) FROM '{small}/green_trips.parquet'
        WHERE lpep_pickup_datetime <> '' AND lpep_dropoff_datetime <> ''""").fetchall()[0][0]
    assert sum(report.values()) == typed
    out = green_load.green_paths(spark, small)["by_month"]
    march = [p for p in os.listdir(out) if p.startswith("year=")]
    assert march
    one_month = spark.read.parquet(f"{small}/green_trips.parquet").limit(0)
    from taxilens.plans.green_ingest import type_green
    green_load.export_by_month(type_green(one_month), out).collect()
    stored = spark.read.option("basePath", out).parquet(out).count()
    assert stored == typed


def test_load_if_absent_never_duplicates(spark, small, out_dir):
    first = green_load.load_trips_if_absent(spark, small).count()
    second = green_load.load_trips_if_absent(spark, small).count()
    assert first == second > 0


def test_yellow_clean_job(spark, small, out_dir):
    cleaned = yellow_clean.yellow_clean_job(spark, small)
    assert cleaned.columns[-5:] == [c + "_indexed" for c in schemas.YELLOW_INDEXED_COLUMNS]
    assert "airport_fee" not in cleaned.columns and "payment_type" not in cleaned.columns
    key = [schemas.YELLOW_PICKUP, "pu_location_indexed", schemas.YELLOW_DROPOFF,
           "do_location_indexed", "trip_distance"]
    assert cleaned.count() == cleaned.select(*key).distinct().count()
    assert cleaned.filter(F.col("passenger_count").isNull() | F.col("extra").isNull()).count() == 0
    lookup = yellow_clean.yellow_wide_lookup(spark, small)
    assert lookup.count() == lookup.distinct().count()


def _split(spark, src: str, dest: str, parts: int) -> list[str]:
    """Writes the table as `parts` separate Parquet files, returns their paths."""
    df = pd.read_parquet(src)
    os.makedirs(dest, exist_ok=True)
    paths = []
    size = -(-len(df) // parts)
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        df.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_streaming_dedup_survives_restart(spark, small, tmp_path):
    staging, source = tmp_path / "staging", tmp_path / "source"
    files = _split(spark, f"{small}/yellow_trips.parquet", str(staging), 4)
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    streaming.run_yellow_dedup(spark, str(source), out, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, source / os.path.basename(f))
    streaming.run_yellow_dedup(spark, str(source), out, ckpt, max_files_per_trigger=1)
    streaming.run_yellow_dedup(spark, str(source), out, ckpt)
    stored = spark.read.schema(schemas.YELLOW_SCHEMA).parquet(out)
    expected = yr.yellow_key_dedup(spark, small).count()
    assert stored.count() == expected
    assert stored.select(*schemas.YELLOW_TRIP_KEY).distinct().count() == expected


def test_streaming_zone_hour_counts_equal_batch(spark, small, tmp_path):
    staging, source = tmp_path / "staging", tmp_path / "source"
    files = _split(spark, f"{small}/yellow_trips.parquet", str(staging), 3)
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for f in files[:1]:
        os.link(f, source / os.path.basename(f))
    streaming.run_zone_hour_counts(spark, str(source), out, ckpt, max_files_per_trigger=1,
                                   snapshot_every=2)
    for f in files[1:]:
        os.link(f, source / os.path.basename(f))
    streaming.run_zone_hour_counts(spark, str(source), out, ckpt, max_files_per_trigger=1,
                                   snapshot_every=2)
    streaming.run_zone_hour_counts(spark, str(source), out, ckpt, snapshot_every=2)
    assert os.listdir(os.path.join(out, "snapshots"))
    got = {(r[0], r[1]): r[2] for r in streaming.current_zone_hour_counts(spark, out).collect()}
    expected = duckdb.sql(f"""SELECT pu_location, date_trunc('hour', tpep_pickup_datetime), count(*)
        FROM '{small}/yellow_trips.parquet' GROUP BY 1, 2""").fetchall()
    assert got == {(a, b): c for a, b, c in expected}


def test_streaming_green_ingest_splits_every_row_once(spark, small, tmp_path):
    source = tmp_path / "source"
    _split(spark, f"{small}/green_trips.parquet", str(source), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streaming.run_green_ingest(spark, str(source), out, ckpt, max_files_per_trigger=1)
    streaming.run_green_ingest(spark, str(source), out, ckpt)
    batch = [T.StructField(streaming.BATCH_COLUMN, T.LongType())]
    typed = green_ingest.read_typed(spark, out, extra=batch)
    quarantine = green_ingest.read_quarantine(spark, out, extra=batch)
    assert typed.count() + quarantine.count() == len(_pandas(small, "green_trips"))
    assert dict(typed.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"
    assert quarantine.filter("lpep_pickup_datetime <> '' AND lpep_dropoff_datetime <> ''").count() == 0


def test_batch_ingest_splits_odd_rows_once(spark, data_root, out_dir):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    typed = green_ingest.green_ingest_typed(spark, odd)
    quarantine = green_ingest.read_quarantine(spark, green_ingest.ingest_path(spark, odd))
    raw = spark.read.parquet(f"{odd}/green_trips.parquet")
    assert typed.count() + quarantine.count() == raw.count()
    assert quarantine.count() > 0
    assert quarantine.exceptAll(raw).count() == 0


def test_partition_profile_covers_every_row(spark, small):
    rows = gr.green_partition_profile(spark, small).collect()
    assert sum(r["rows"] for r in rows) == len(_pandas(small, "green_trips"))
    assert all(r["rows"] > 0 for r in rows)


def test_zone_hours_where_clocks_change(spark, small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = sorted(map(str, gr.zone_hour_demand(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, gr.zone_hour_demand(spark, small).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streaming_dedup_over_several_batches(spark, small, tmp_path):
    source = tmp_path / "source"
    _split(spark, f"{small}/yellow_trips.parquet", str(source), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streaming.run_yellow_dedup(spark, str(source), out, ckpt, max_files_per_trigger=1)
    stored = spark.read.schema(schemas.YELLOW_SCHEMA).parquet(out)
    keyed = spark.read.parquet(f"{small}/yellow_trips.parquet")
    assert stored.count() == keyed.select(*schemas.YELLOW_TRIP_KEY).distinct().count()


def test_yellow_cleaning_codes_and_rows(spark, small, out_dir):
    raw = spark.read.parquet(f"{small}/yellow_trips.parquet")
    cleaned, both, _ = yellow_clean.clean_yellow(raw)
    frame = both.toPandas()
    # Codes: rank by descending count over the kept rows, ties by code point, null last.
    for c in schemas.YELLOW_INDEXED_COLUMNS:
        counts = frame[c].value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        codes = {v: float(i) for i, (v, _) in enumerate(ranked)}
        expected = frame[c].map(lambda v: codes.get(v, float(len(codes))) if v is not None
                                else float(len(codes)))
        assert (frame[c + "_indexed"] == expected).all()
    # Rows: every kept row is a whole input row after the fills.
    base = [c for c in schemas.YELLOW_COLUMNS if c not in schemas.YELLOW_EMPTY_COLUMNS]
    filled = yellow_clean.fill_missing(raw).select(*base).distinct()
    assert both.select(*base).exceptAll(filled).count() == 0
    assert cleaned.count() == raw.select(*schemas.YELLOW_TRIP_KEY).distinct().count()


def test_stream_checkpoints_stay_put_across_calls(spark, small, out_dir):
    first = streaming.stream_locations(spark, small, "x")
    spark.sparkContext.setCheckpointDir(out_dir + "/elsewhere")
    assert streaming.stream_locations(spark, small, "x") == first


def test_end_to_end_outputs(spark, small, out_dir):
    summary = {r["output"]: r["rows"] for r in green_load.green_end_to_end(spark, small).collect()}
    cleaned = summary["cleaned"]
    assert summary["warehouse." + green_load.TRIPS_TABLE] == cleaned > 0
    assert summary["report.top_tip_zones"] == 30 and summary["report.tolls_by_dropoff_top15"] == 15
    assert 1 <= summary["report.distance_by_pickup_hour"] <= 24
    trips = Warehouse(spark, small).read(green_load.TRIPS_TABLE)
    assert sorted(r["index"] for r in trips.select("index").collect()) == list(range(cleaned))
    assert {"pu_latitude", "do_longitude", "payment_type_Cash"} <= set(trips.columns)
    # Rerunning reuses the stored cleaned table and replaces every load.
    again = {r["output"]: r["rows"] for r in green_load.green_end_to_end(spark, small).collect()}
    assert again == summary


def test_warehouse_treats_an_unfinished_table_as_absent(spark, small, out_dir):
    warehouse = Warehouse(spark, small)
    path = warehouse.path("partial")
    spark.range(2).write.parquet(path)
    os.unlink(os.path.join(path, "_SUCCESS"))
    assert not warehouse.exists("partial")
    table, created = warehouse.create_if_absent(spark.range(4), "partial")
    assert created and table.count() == 4
    table, created = warehouse.create_if_absent(spark.range(9), "partial")
    assert not created and table.count() == 4
