"""Operators on small hand-built rows with known answers, including nulls,
ties, repeated rows and signs."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset
from taxilens import schemas
from taxilens.functions import labels, money, timefns
from taxilens.operators import dedup, encoding, geo, impute, outliers, profiling, repair
from taxilens.operators.fitting import Fence
from taxilens.operators.rows import delete_where, gap_free_index, position_index, top_groups, update_where
from taxilens.sources.tables import INPUT_ORDER, with_input_order

TS = "ts timestamp_ntz"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_time_text_parsing(spark):
    df = spark.createDataFrame([("2023-03-13 18:15:32",), ("",), (None,), ("2023-02-30 10:00:00",),
                                ("2023-3-1 10:00:00",), ("2023-03-13T18:15:32",)], "t string")
    got = [r[0] for r in df.select(timefns.parse_time_text(F.col("t"))).collect()]
    assert got == [ts("2023-03-13 18:15:32"), None, None, None, None, None]


def test_calendar_features(spark):
    days = ["2016-01-01", "2016-11-06", "2016-11-30", "2016-11-05", "2016-11-07", "2016-11-08"]
    df = spark.createDataFrame([(ts(d + " 12:00:00"),) for d in days] + [(None,)], TS)
    rows = df.select(timefns.sunday_week(F.col("ts")).alias("w"),
                     timefns.iso_week(F.col("ts")).alias("iso"),
                     timefns.date_range_text(F.col("ts")).alias("r"),
                     timefns.range_day_type(F.col("ts")).alias("d"),
                     timefns.weekend_flag(F.col("ts")).alias("wk")).collect()
    assert rows[0]["w"] == 0 and rows[0]["iso"] == 53
    assert rows[1]["w"] == 45
    assert rows[2]["r"] == "2016-11-30 to 2016-12-06"
    # Saturday, Sunday and Monday are 'Weekend' by the seven-day range rule.
    assert [r["d"] for r in rows] == ["Normal day", "Weekend", "Normal day", "Weekend", "Weekend",
                                      "Normal day", None]
    assert [r["wk"] for r in rows] == [0, 1, 0, 1, 0, 0, 0]


def test_sunday_week_matches_strftime_for_every_day(spark):
    start = dt.date(2015, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(3 * 366)]
    df = spark.createDataFrame([(dt.datetime(d.year, d.month, d.day),) for d in days], TS)
    got = [r[0] for r in df.select(timefns.sunday_week(F.col("ts"))).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_duration_minutes(spark):
    df = spark.createDataFrame([(5400,), (-90,), (0,), (None,)], "s long")
    rows = df.select(timefns.minutes_past_hour(F.col("s")).alias("m"),
                     timefns.total_minutes(F.col("s")).alias("t")).collect()
    assert [r["m"] for r in rows] == [30.0, 58.5, 0.0, None]
    assert [r["t"] for r in rows] == [90.0, -1.5, 0.0, None]


def test_labels_and_money(spark):
    df = spark.createDataFrame([("A", "B", 5.755), (None, "B", 2.355), ("A", None, 0.0)],
                               "pu string, do string, x double")
    rows = df.select(labels.route_label(F.col("pu"), F.col("do")).alias("r"),
                     money.money_label(F.col("x")).alias("m"),
                     labels.known_label(F.col("pu"), ["A"]).alias("k")).collect()
    assert [r["r"] for r in rows] == ["A to B", None, None]
    assert [r["m"] for r in rows] == ["$5.76", "$2.36", "$0.00"]
    assert [r["k"] for r in rows] == ["A", "Other", "A"]


def test_row_sum_treats_null_as_zero(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    assert [r[0] for r in df.select(money.row_sum(["a", "b"])).collect()] == [1.0, 0.0]


def _trips(spark, rows):
    cols = "k string, fare double, tip double, _order long"
    return spark.createDataFrame(rows, cols)


def test_refund_mirror_keeps_first_with_its_signs(spark):
    rows = [("a", -5.0, -1.0, 0),   # refund stored first: it is kept
            ("a", 5.0, 1.0, 1),
            ("b", 3.0, 0.0, 2),
            ("b", 3.0, -0.0, 3),    # -0.0 equals 0.0
            ("b", 3.0, 0.0, 4),     # exact repeat
            (None, 2.0, None, 5),
            (None, -2.0, None, 6),  # null equals null
            ("c", 1.0, 2.0, 7)]
    df = _trips(spark, rows).repartition(3)
    got = sorted(dedup.drop_refund_mirrors(df, "_order").collect(), key=lambda r: (r["k"] or "~"))
    assert [(r["k"], r["fare"], r["tip"]) for r in got] == [
        ("a", -5.0, -1.0), ("b", 3.0, 0.0), ("c", 1.0, 2.0), (None, 2.0, None)]


def test_refund_mirrors_do_not_depend_on_partitioning(spark):
    rows = [(f"z{i % 7}", float((-1) ** i * (i % 5)), float(i % 3), i) for i in range(300)]
    one = dedup.drop_refund_mirrors(_trips(spark, rows).coalesce(1), "_order").collect()
    many = dedup.drop_refund_mirrors(_trips(spark, rows).repartition(11), "_order").collect()
    assert sorted(one) == sorted(many)


def test_exact_duplicates_and_report(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 1.0), ("a", -1.0), (None, None),
                                (None, None)], "k string, x double")
    assert dedup.drop_exact_duplicates(df).count() == 3
    report = {(r["k"], r["x"]): r["extra_copies"] for r in dedup.duplicate_report(df).collect()}
    assert report == {("a", 1.0): 2, (None, None): 1}


def test_key_duplicates(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), (None, 1, "z"), (None, 1, "w"),
                                ("b", 2, "v")], "k string, n int, p string")
    kept = dedup.drop_key_duplicates(df, ["k", "n"])
    assert kept.count() == 3
    assert dedup.drop_key_duplicates(kept, ["k", "n"]).count() == 3
    row = dedup.key_duplicate_count(df, ["k", "n"]).first()
    assert (row["total_rows"], row["distinct_keys"], row["duplicate_rows"]) == (5, 3, 2)


def _money_rows(spark, rows):
    schema = ("payment_type string, trip_distance double, fare_amount double, extra double, "
              "mta_tax double, tip_amount double, tolls_amount double, "
              "improvement_surcharge double, total_amount double, passenger_count double")
    return spark.createDataFrame(rows, schema)


def test_negative_fare_rules(spark):
    rows = [("Cash", 0.0, -5.0, -0.5, -0.5, 0.0, 0.0, -0.3, -6.3, 1.0),        # deleted
            ("Cash", 2.0, -5.0, -0.5, -0.5, 0.0, 0.0, -0.3, -6.3, 1.0),        # flipped
            ("Cash", None, -5.0, None, -0.5, 0.0, 0.0, -0.3, -5.8, -1.0),      # null distance: flipped
            ("Credit card", 0.0, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 1.0),   # not 'paid': kept
            ("No charge", 0.0, -5.0, None, -0.5, 0.0, 0.0, -0.3, -5.8, 1.0),  # zeroed
            ("Dispute", 0.0, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 1.0),       # deleted
            (None, 0.0, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 1.0)]            # no rule
    out = repair.repair_negative_fares(_money_rows(spark, rows)).collect()
    assert len(out) == 5
    flipped = [r for r in out if r["payment_type"] == "Cash"]
    assert all(r["fare_amount"] == 5.0 and r["total_amount"] > 0 for r in flipped)
    assert flipped[1]["passenger_count"] == 1.0 and flipped[1]["extra"] is None
    zeroed = [r for r in out if r["payment_type"] == "No charge"][0]
    assert (zeroed["fare_amount"], zeroed["extra"], zeroed["total_amount"]) == (0.0, 0.0, 0.0)
    assert zeroed["passenger_count"] == 1.0
    assert [r["fare_amount"] for r in out if r["payment_type"] == "Credit card"] == [-5.0]


def test_reconcile_never_lowers_and_recompute(spark):
    rows = [("Cash", 1.0, 5.0, 0.5, 0.5, 1.0, 0.0, 0.3, 6.0, 1.0),
            ("Cash", 1.0, 5.0, 0.5, 0.5, 1.0, 0.0, 0.3, 9.0, 1.0),
            ("Cash", 1.0, 5.0, None, 0.5, 1.0, 0.0, 0.3, None, 1.0)]
    df = _money_rows(spark, rows)
    got = [r["total_amount"] for r in repair.reconcile_total(df).collect()]
    assert got == [pytest.approx(7.3), 9.0, None]
    got = [r["total_amount"] for r in repair.recompute_total(df).collect()]
    assert got == [pytest.approx(7.3), pytest.approx(7.3), pytest.approx(6.8)]


def test_empty_columns(spark):
    df = spark.createDataFrame([(None, "", 1.0), (None, None, None)], "a double, b string, c double")
    flags = {r["column_name"]: r["dropped"] for r in repair.empty_column_flags(df, "t").collect()}
    assert flags == {"a": True, "b": False, "c": False}
    assert repair.drop_empty_columns(df).columns == ["b", "c"]


def test_imputation(spark):
    df = spark.createDataFrame([
        (1.0, None, "Cash", ts("2023-03-01 16:10:00"), 10.0, 0.3, 0.0, 1.0),
        (2.0, None, "Cash", ts("2023-03-01 21:00:00"), 10.0, 0.3, 0.0, 1.0),
        (None, None, None, ts("2023-03-01 09:00:00"), 10.0, 0.3, 0.0, 1.0),
        (4.0, 1.0, "Credit card", ts("2023-03-01 09:00:00"), 10.0, 0.3, 0.0, 1.0),
        (5.0, None, "Credit card", None, 10.0, 0.3, 0.0, 1.0),
        (6.0, None, None, ts("2023-03-01 09:00:00"), None, 0.3, 0.0, 1.0)],
        "passenger_count double, extra double, payment_type string, ts timestamp_ntz, "
        "total_amount double, improvement_surcharge double, tolls_amount double, tip_amount double")
    fitted = impute.fit_green_imputation(df)
    # median of 1, 2, 4, 5, 6 is 4; 'Cash' and 'Credit card' tie and the smaller wins
    assert fitted == {"passenger_count": 4.0, "payment_type": "Cash"}
    out = impute.impute_green(df, fitted, F.hour(F.col("ts"))).collect()
    assert [r["extra"] for r in out] == [1.0, 0.5, pytest.approx(8.7), 1.0, None, None]
    assert out[2]["passenger_count"] == 4.0 and out[2]["payment_type"] == "Cash"


def test_even_count_median(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (12.0,), (60.0,), (None,)], "tolls double")
    kept = delete_where(df, F.col("tolls") > 50)
    m = outliers.fit_median(kept, "tolls")
    assert m == 3.0
    capped = kept.withColumn("tolls", outliers.cap_with_value(F.col("tolls"), 10, m))
    assert [r[0] for r in capped.collect()] == [0.0, 2.0, 4.0, 3.0, None]


def test_fences_and_replacement(spark):
    values = [float(v) for v in range(1, 11)] + [100.0, -100.0, None]
    df = spark.createDataFrame([(v, v) for v in values], "x double, e double")
    fences = outliers.fit_fences(df, ["x", "e"])
    f = fences["x"]
    # 12 values -100, 1..10, 100: linear interpolation at q * 11
    assert (f.p10, f.p25, f.p75, f.p90) == (pytest.approx(1.1), pytest.approx(2.75),
                                            pytest.approx(8.25), pytest.approx(9.9))
    assert f.lower == pytest.approx(2.75 - 2.5 * 5.5) and f.upper == pytest.approx(8.25 + 2.5 * 5.5)
    out = outliers.replace_outliers(df, fences, swapped=("e",)).collect()
    assert [r["x"] for r in out][-3:] == [pytest.approx(9.9), pytest.approx(1.1), None]
    assert [r["e"] for r in out][-3:] == [pytest.approx(1.1), pytest.approx(9.9), None]
    counts = {r["column_name"]: (r["below_count"], r["above_count"])
              for r in outliers.outlier_counts(df, fences).collect()}
    assert counts == {"x": (1, 1), "e": (1, 1)}


def test_fence_of_empty_column_is_null():
    assert Fence("c", None, None, None, None).lower is None


def test_impossible_trips(spark):
    df = spark.createDataFrame([
        (7.0, 10.0, 0.0, 0.3, 1.0, 100), (1.0, 250.0, 0.0, 0.3, 1.0, 100),
        (1.0, 10.0, 60.0, 0.3, 1.0, 100), (1.0, 10.0, 0.0, -0.3, 1.0, 100),
        (1.0, 10.0, 0.0, 0.3, 0.0, 0), (1.0, 10.0, 0.0, 0.3, 0.0, 30),
        (1.0, 10.0, 0.0, -0.5, 0.0, None), (None, None, None, None, None, None)],
        "p double, fare double, tolls double, s double, d double, secs long")
    test = outliers.impossible_trip(F.col("p"), F.col("fare"), F.col("tolls"), F.col("s"), F.col("d"),
                                    F.col("secs"))
    assert [r[0] for r in df.select(test).collect()] == [True, True, True, True, True, False, False,
                                                          False]


def test_update_where_uses_values_before_change(spark):
    df = spark.createDataFrame([(-1.0, -2.0), (1.0, 2.0), (None, 3.0)], "a double, b double")
    out = update_where(df, F.col("a") < 0, {"a": F.abs("a"), "b": F.col("a") * 10}).collect()
    assert [(r["a"], r["b"]) for r in out] == [(1.0, -10.0), (1.0, 2.0), (None, 3.0)]


def test_top_groups_tie_break_and_null_last(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), (None, 5.0), ("c", None), ("d", 1.0)],
                               "k string, m double")
    assert [r["k"] for r in top_groups(df, "m", "k", 3).collect()] == [None, "a", "b"]
    assert [r["k"] for r in top_groups(df, "m", "k", 5, descending=False).collect()] == \
        ["d", "a", "b", None, "c"]


def test_gap_free_index_follows_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).repartition(9)
    rows = gap_free_index(df, "v").collect()
    assert sorted(r["index"] for r in rows) == list(range(500))
    assert all(r["index"] == r["v"] for r in rows)


def test_position_index_numbers_rows_of_many_files_in_stored_order(spark, tmp_path):
    for i, n in enumerate((40, 0, 1, 59)):
        first = (0, 40, 40, 41)[i]
        spark.range(first, first + n).coalesce(1).write.parquet(f"{tmp_path}/t/part={i}")
    scan = with_input_order(spark.read.parquet(f"{tmp_path}/t"))
    rows = position_index(scan.withColumn("twice", F.col("id") * 2), scan, INPUT_ORDER).collect()
    assert sorted(r["index"] for r in rows) == list(range(100))
    assert all(r["index"] == r["id"] and r["twice"] == 2 * r["id"] for r in rows)


def test_position_index_leaves_rows_where_they_are(spark, tmp_path):
    spark.range(100).repartition(3).write.parquet(f"{tmp_path}/t")
    scan = with_input_order(spark.read.parquet(f"{tmp_path}/t"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = position_index(scan, scan, INPUT_ORDER)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_one_hot_and_codes(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("b", "y"), (None, "x")],
                               "c string, z string")
    vocab = encoding.fit_vocabularies(df, ["c"])
    assert vocab == {"c": ["a", "b"]}
    out = encoding.one_hot(df, vocab)
    assert out.columns == ["z", "c_a", "c_b"]
    assert [(r["c_a"], r["c_b"]) for r in out.collect()] == [(False, True), (True, False),
                                                            (False, True), (False, False)]
    codes = {(r["column_name"], r["original_value"]): r["imputed_value"]
             for r in encoding.sorted_codes(df, ["c", "z"]).collect()}
    assert codes == {("c", "a"): 0, ("c", "b"): 1, ("z", "x"): 0, ("z", "y"): 1}
    with pytest.raises(ValueError):
        encoding.fit_vocabularies(df, ["c", "z"], max_values=3)


def test_frequency_codes(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("B",)], "v string")
    codes = {r["value"]: r["code"] for r in encoding.frequency_codes(df, ["v"]).collect()}
    # c is most frequent; then ties by code point: 'B' < 'a' < 'b'; null gets n = 4
    assert codes == {"c": 0.0, "B": 1.0, "a": 2.0, "b": 3.0, None: 4.0}
    table = encoding.frequency_codes(df, ["v"])
    applied = encoding.apply_frequency_codes(
        spark.createDataFrame([("a",), ("zz",), (None,)], "v string"), table, ["v"]).collect()
    assert [r["v_indexed"] for r in applied] == [2.0, 4.0, 4.0]


def test_coordinates_last_row_wins(spark):
    zones = spark.createDataFrame([("A", 1.0, 2.0, 0), ("B", 3.0, 4.0, 1), ("A", 5.0, 6.0, 2)],
                                  "Location string, Latitude double, Longitude double, _o int")
    gaz = geo.latest_coordinates(zones, "_o")
    trips = spark.createDataFrame([("A", "B"), ("A", "A"), ("C", None), ("a", "B")],
                                  "pu string, do string")
    out = geo.add_coordinates(trips, gaz, {"pu": "pu_c", "do": "do_c"}).collect()
    assert len(out) == 4
    pairs = sorted((r["pu"], r["do"], tuple(r["pu_c"]) if r["pu_c"] else None) for r in out)
    assert pairs[0] == ("A", "A", (5.0, 6.0))
    assert ("C", None, None) in pairs and ("a", "B", None) in pairs
    sentinel = [r[0] for r in trips.select(impute.coordinates_sentinel(F.lit(None).cast(
        schemas.COORDINATE_TYPE))).collect()]
    assert tuple(sentinel[0]) == (-1.0, -1.0)


def test_profiles(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 1.0, None), ("b", 1.0, None),
                                ("", None, None)], "s string, x double, n double")
    prof = {r["column_name"]: (r["non_null_count"], r["null_count"])
            for r in profiling.column_profile(df).collect()}
    assert prof == {"s": (4, 0), "x": (3, 1), "n": (0, 4)}
    miss = {r["column"]: r["percentage_missing"] for r in profiling.missing_percentage(df).collect()}
    assert miss == {"s": 25.0, "x": 25.0, "n": 100.0}
    skew = {r["column_name"]: r["skewness"] for r in profiling.skewness_report(df, ["x", "n"]).collect()}
    assert skew == {"x": 0.0, "n": None}
    cat = profiling.describe_categorical(df, ["s"]).first()
    assert (cat["count"], cat["unique"], cat["top"], cat["freq"]) == (4, 3, "a", 2)
    num = {r["column_name"]: r for r in profiling.describe_numeric(df, ["x", "n"]).collect()}
    assert num["n"]["count"] == 0 and num["n"]["mean"] is None
    assert num["x"]["std"] == 0.0 and num["x"]["p50"] == 1.0
    empty = spark.createDataFrame([], "s string")
    assert profiling.missing_percentage(empty).first()["percentage_missing"] is None


def test_skewness_matches_bias_adjusted_formula(spark):
    values = [1.0, 2.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    n = len(values)
    mean = sum(values) / n
    m2 = sum((v - mean) ** 2 for v in values) / n
    m3 = sum((v - mean) ** 3 for v in values) / n
    expected = (n * (n - 1)) ** 0.5 / (n - 2) * m3 / m2 ** 1.5
    assert profiling.skewness_report(df, ["x"]).first()["skewness"] == pytest.approx(expected)


def test_rank_within_column_large_path_matches_window(spark):
    rows = [("a", f"v{i:03d}", i % 4) for i in range(60)] + [("b", f"w{i:02d}", 1) for i in range(25)]
    table = spark.createDataFrame(rows, "column_name string, value string, n int")
    order = [F.col("n").desc(), F.col("value").asc()]
    small = encoding.rank_within_column(table, order, "r", window_max_rows=1000).collect()
    large = encoding.rank_within_column(table.repartition(5), order, "r", window_max_rows=10).collect()
    key = lambda r: (r["column_name"], r["value"])
    assert sorted((key(r), r["r"]) for r in small) == sorted((key(r), r["r"]) for r in large)


def test_gap_free_index_with_repeated_sort_keys(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("k"), F.col("id")).repartition(4)
    rows = gap_free_index(df, "k").collect()
    assert sorted(r["index"] for r in rows) == list(range(300))
    by_key = sorted(rows, key=lambda r: r["index"])
    assert [r["k"] for r in by_key] == sorted(r["k"] for r in rows)


def test_csv_reader_nulls_quotes_and_order(spark, tmp_path):
    from taxilens.sources.tables import INPUT_ORDER, PANDAS_NULL_TOKENS, read_trips_csv

    path = tmp_path / "trips.csv"
    # A made-up export: a quoted zone with a comma, pandas-style missing tokens.
    path.write_text("Vendor,PU Location,Passenger Count,Payment Type\n"
                    'A,"Queens,Hollis",1,Cash\n'
                    "B,NA,nan,N/A\n"
                    'C,Bronx,x,""\n')
    columns = ["vendor", "pu_location", "passenger_count", "payment_type"]
    rows = read_trips_csv(spark, str(path), columns, keep_order=True).orderBy(INPUT_ORDER).collect()
    assert [tuple(r)[:4] for r in rows] == [("A", "Queens,Hollis", "1", "Cash"), ("B", "NA", "nan", "N/A"), ("C", "Bronx", "x", "")]
    rows = read_trips_csv(spark, str(path), columns, PANDAS_NULL_TOKENS).collect()
    assert sorted(map(tuple, rows))[1] == ("B", None, None, None)
    with pytest.raises(ValueError, match="tolls"):
        read_trips_csv(spark, str(path), ["vendor", "tolls"])


def test_csv_survives_any_text(spark, tmp_path):
    from taxilens.sources.sinks import read_csv_output, write_csv

    texts = [None, "", " ", "a ", ' "x', '"', '""', 'a"b', "a,b", "a\nb", "\n", "\\", "a\\", '\\"', '\\,"', "NA", "é漢", "\r\n", "x\ry", "\t", "#a"]
    df = spark.createDataFrame([(i, t, t, i / 3) for i, t in enumerate(texts)], "i int, a string, b string, c double")
    write_csv(df, f"{tmp_path}/csv")
    back = read_csv_output(spark, f"{tmp_path}/csv", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_exclude_rows_and_small_profiles(spark):
    from taxilens.operators.joins import exclude_rows

    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, v int")
    flagged = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r["v"] for r in exclude_rows(df, flagged, "k").collect()] == [2]
    shape = profiling.table_shape(df).first()
    assert (shape["rows"], shape["columns"]) == (4, 2)
    assert profiling.distinct_count(df, "k").first()[0] == 3
    assert profiling.distinct_values(df, "k").count() == 3


def test_refund_mirrors_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        sign = rng.choice([1.0, -1.0])
        fare = rng.choice([0.0, 2.5, 7.0, None])
        tip = rng.choice([0.0, 1.0, None])
        rows.append((rng.choice(["a", "b", None]), None if fare is None else sign * fare,
                     None if tip is None else sign * tip, i))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, fare double, tip double, _order long").repartition(6)
    got = as_multiset((r["k"], r["fare"], r["tip"]) for r in dedup.drop_refund_mirrors(df, "_order").collect())

    first = {}
    for k, fare, tip, _ in sorted(rows, key=lambda r: r[3]):
        key = (k, None if fare is None else abs(fare), None if tip is None else abs(tip))
        first.setdefault(key, (k, fare, tip))
    assert got == as_multiset(first.values())


def test_materialize_once_rebuilds_an_unfinished_output(spark, tmp_path):
    from taxilens.sources.sinks import add_build, materialize_once

    path = str(tmp_path / "table")
    (Path(add_build(spark.range(3), path)) / "_SUCCESS").unlink()
    built_rows = spark.range(5)
    stored, built = materialize_once(spark, path, lambda: built_rows)
    assert built and stored.count() == 5
    again, built_again = materialize_once(spark, path, lambda: spark.range(9))
    assert not built_again and again.count() == 5


def test_key_duplicates_keep_first_in_order(spark):
    df = spark.createDataFrame([("a", 1, "late", 5), ("a", 1, "early", 2), (None, 1, "x", 9),
                                (None, 1, "y", 3)], "k string, n int, p string, _o long").repartition(3)
    kept = {(r["k"], r["n"]): r["p"] for r in dedup.drop_key_duplicates(df, ["k", "n"], "_o").collect()}
    assert kept == {("a", 1): "early", (None, 1): "y"}


def test_one_hot_names_with_signs_or_other_case(spark, tmp_path):
    from taxilens.operators.geo import add_coordinates
    from taxilens.sources.sinks import write_csv

    rows = [("cash", "A"), ("Cash", "B"), ("Acme, `Inc.`", None), (None, "A")]
    df = spark.createDataFrame(rows, "kind string, zone string")
    out = encoding.one_hot(df, {"kind": ["cash", "Cash", "Acme, `Inc.`"]})
    assert out.columns == ["zone", "kind_Acme, `Inc.`", "kind_Cash", "kind_cash_2"]
    assert [tuple(r)[1:] for r in out.collect()] == [(False, False, True), (False, True, False), (True, False, False), (False,) * 3]
    zones = spark.createDataFrame([("A", (1.0, 2.0))], "location string, coordinates struct<latitude:double,longitude:double>")
    write_csv(add_coordinates(out, zones, {"zone": "zone_coordinates"}), f"{tmp_path}/trips")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_path}/trips")
    assert back.columns == [*out.columns, "zone_latitude", "zone_longitude"] and back.count() == 4


def test_key_duplicates_match_brute_force(spark):
    rows = [(k, x, f"{k} {x} {i}", i) for i, (k, x) in enumerate(
        [(None, 0.0), ("a", -0.0), ("a", 0.0), ("a", float("nan")), ("b", 1.0), ("a", float("nan")), (None, -0.0), ("a", None), (None, None), ("a", None)])]
    df = spark.createDataFrame(rows, "k string, x double, p string, _o long").repartition(4)
    kept = sorted(int(r["p"].split()[-1]) for r in dedup.drop_key_duplicates(df, ["k", "x"], "_o").collect())
    assert kept == [0, 1, 3, 4, 7, 8]


@pytest.mark.parametrize("limit", ["1000", "0"])
def test_rows_without_a_partner_skip_the_first_row_aggregate(spark, limit):
    """Of 1000 rows with 20 repeats, only the 40 rows with a partner are grouped whole, broadcast or not."""
    df = spark.range(980).union(spark.range(20)).select((F.col("id") * 1.5).alias("x"), F.col("id").cast("string").alias("k")) \
        .withColumn("_o", F.monotonically_increasing_id())
    spark.conf.set("taxilens.broadcast.maxRows", limit)
    try:
        kept = dedup.drop_refund_mirrors(df, "_o")
        assert kept.count() == 980 and kept.distinct().count() == 980
    finally:
        spark.conf.unset("taxilens.broadcast.maxRows")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by" in plan and "LeftAnti" in plan
    assert re.search(r"Aggregate [^\n]*min_by[^\n]*\n(?:[^\n]*Project[^\n]*\n)*[^\n]*Join LeftSemi", plan)


def test_duplicate_removal_broadcasts_a_filter_instead_of_moving_every_row(spark):
    """However many keys repeat, rows without a partner stay where they are: both joins broadcast."""
    df = spark.range(3500).select((F.col("id") % 3000 * 1.5).alias("x"), (F.col("id") % 3000).cast("string").alias("k"), F.col("id").alias("_o"))
    for key, value in (("taxilens.broadcast.maxRows", "100"), ("spark.sql.autoBroadcastJoinThreshold", "-1")):
        spark.conf.set(key, value)
    try:
        kept = dedup.drop_refund_mirrors(df, "_o")
        assert kept.count() == 3000 and kept.distinct().count() == 3000
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("taxilens.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_hash_filter_finds_all_its_hashes_and_few_others(spark, monkeypatch):
    """With 5 hashes a word, as many as 5 million have in a filter of full size."""
    from taxilens.operators import joins

    monkeypatch.setattr(joins, "FILTER_WORDS", 1 << 10)
    rows = spark.range(105_000).select("id", F.xxhash64("id").alias("h"))
    known, found = joins.hash_filter(rows.where("id < 5000"), "h")
    matched = rows.join(known, found, "left_semi")
    assert known.count() <= 1 << 10
    assert matched.where("id < 5000").count() == 5000
    assert matched.where("id >= 5000").count() < 3000


def test_csv_output_is_split_into_files_of_bounded_size(spark, tmp_path):
    from taxilens.sources.csv_form import CSV_FILE_ROWS
    from taxilens.sources.sinks import read_csv_output, write_csv

    df = spark.range(2 * CSV_FILE_ROWS + 1).coalesce(1)
    write_csv(df, f"{tmp_path}/csv")
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    back = read_csv_output(spark, f"{tmp_path}/csv", df.schema)
    assert back.agg(F.count("id"), F.count_distinct("id")).first() == (df.count(),) * 2
