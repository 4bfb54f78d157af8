"""The whole green cleaning against an independent, row-at-a-time pandas
version of the same nine stages, row for row."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from helpers import as_multiset
from taxilens import schemas
from taxilens.plans import green_deliveries, green_ingest, green_load
from taxilens.sources.sinks import latest_build

PARTS = list(schemas.MONEY_COMPONENTS)
TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def quantile(values, p):
    """Linear interpolation at position p x (n - 1) of the sorted values."""
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or v[lo] == v[hi]:
        return v[lo]
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def row_sum(frame):
    total = frame[PARTS[0]].fillna(0.0)
    for c in PARTS[1:]:
        total = total + frame[c].fillna(0.0)
    return total


def fenced(frame, col, fit, swapped=False):
    vals = frame[col].tolist()
    p10, p25, p75, p90 = fit.setdefault(col, [quantile(vals, p) for p in (0.10, 0.25, 0.75, 0.90)])
    lower, upper = p25 - 2.5 * (p75 - p25), p75 + 2.5 * (p75 - p25)
    low_value, high_value = (p90, p10) if swapped else (p10, p90)
    out = frame[col].copy()
    out[frame[col] < lower - 1e-9] = low_value
    out[frame[col] > upper + 1e-9] = high_value
    return out


def pandas_clean(raw: pd.DataFrame, fit: dict | None = None, since: str = "", until: str = "9") -> pd.DataFrame:
    """Cleans the trips picked up from `since` until `until`. Values found in `fit` are used instead of
    fitted ones; the others are added to it."""
    fit = {} if fit is None else fit
    df = raw[(raw[schemas.GREEN_PICKUP] >= since) & (raw[schemas.GREEN_PICKUP] < until)].copy()
    for c in (schemas.GREEN_PICKUP, schemas.GREEN_DROPOFF):
        ok = df[c].map(lambda t: isinstance(t, str) and TIME_TEXT.fullmatch(t) is not None)
        df[c] = pd.to_datetime(df[c].where(ok), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    df = df[df[schemas.GREEN_PICKUP].notna() & df[schemas.GREEN_DROPOFF].notna()]

    doubles = [f.name for f in schemas.GREEN_RAW_SCHEMA.fields if f.dataType.simpleString() == "double"]
    key = df.copy()
    for c in doubles:
        key[c] = key[c].abs()
    df = df[~key.duplicated(keep="first")].copy()

    neg = df["fare_amount"] < 0
    zero = df["trip_distance"] == 0
    paid = df["payment_type"].isin(["Cash", "Credit Card"])
    delete = neg & zero & (paid | (df["payment_type"] == "Dispute"))
    flip = neg & paid & ~zero
    no_charge = neg & zero & (df["payment_type"] == "No charge")
    for c in doubles:
        df.loc[flip, c] = df.loc[flip, c].abs()
    for c in PARTS + ["total_amount"]:
        df.loc[no_charge, c] = 0.0
    df = df[~delete].copy()
    s = row_sum(df)
    df["total_amount"] = s.where(s > df["total_amount"], df["total_amount"])
    df = df.drop(columns=["ehail_fee", "congestion_surcharge"])

    df["trip_duration"] = df[schemas.GREEN_DROPOFF] - df[schemas.GREEN_PICKUP]
    seconds = df["trip_duration"].dt.total_seconds()
    df["trip_duration_hours"] = seconds / 3600.0

    counts = df["payment_type"].dropna().value_counts()
    median = fit.setdefault("median", quantile(df["passenger_count"].tolist(), 0.5))
    mode = fit.setdefault("mode", sorted(counts[counts == counts.max()].index)[0])
    hour = df[schemas.GREEN_PICKUP].dt.hour
    missing = df["extra"].isna()
    residual = df["total_amount"] - df["improvement_surcharge"] - df["tolls_amount"] - df["tip_amount"]
    extra = df["extra"].copy()
    extra[missing & hour.between(16, 19)] = 1.0
    extra[missing & hour.between(20, 23)] = 0.5
    rest = missing & ~hour.between(16, 23)
    extra[rest] = residual[rest]
    df["extra"] = extra
    df["passenger_count"] = df["passenger_count"].fillna(median)
    df["payment_type"] = df["payment_type"].fillna(mode)

    df = df[~(df["passenger_count"] > 6)].copy()
    df["trip_distance"] = fenced(df, "trip_distance", fit)
    df = df[~(df["fare_amount"] > 200)].copy()
    seconds = df["trip_duration"].dt.total_seconds()
    df["trip_duration_minutes"] = (seconds % 3600) / 60.0
    phantom = (df["fare_amount"] > 0) & (df["trip_distance"] == 0) & (seconds == 0)
    df = df[~phantom].copy()
    toll_median = fit.setdefault("tolls", quantile(df["tolls_amount"].where(df["tolls_amount"] <= 50).tolist(), 0.5))
    fare, extra_new, tip = (fenced(df, "fare_amount", fit), fenced(df, "extra", fit, swapped=True),
                            fenced(df, "tip_amount", fit))
    df["fare_amount"], df["extra"], df["tip_amount"] = fare, extra_new, tip
    df = df[~(df["tolls_amount"] > 50)].copy()
    df.loc[df["tolls_amount"] > 10, "tolls_amount"] = toll_median
    df = df[~(df["improvement_surcharge"] == -0.3)].copy()
    df["total_amount"] = row_sum(df)

    day = df[schemas.GREEN_PICKUP].dt.normalize()
    df["week_number"] = df[schemas.GREEN_PICKUP].dt.strftime("%U").astype(int)
    df["date_range"] = day.dt.strftime("%Y-%m-%d") + " to " + \
        (day + pd.Timedelta(days=6)).dt.strftime("%Y-%m-%d")
    for zone, out in (("pu_location", "pickup_loc_encoded"), ("do_location", "dropoff_loc_encoded")):
        codes = fit.setdefault(zone, {v: i for i, v in enumerate(sorted(df[zone].dropna().unique()))})
        df[out] = df[zone].map(codes).astype("Int64")
    weekend_start = day.dt.dayofweek >= 5
    weekend_end = (day + pd.Timedelta(days=6)).dt.dayofweek >= 5
    df["day_type"] = np.where(weekend_start | weekend_end, "Weekend", "Normal day")
    return df


def with_flags(df: pd.DataFrame) -> pd.DataFrame:
    for c in schemas.GREEN_ONE_HOT_COLUMNS:
        for v in sorted(df[c].dropna().unique()):
            df[f"{c}_{v}"] = df[c] == v
        df = df.drop(columns=[c])
    return df


def _rows(frame: pd.DataFrame, columns) -> list:
    out = []
    for rec in frame[columns].itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            elif isinstance(v, pd.Timestamp):
                row.append(v.to_pydatetime())
            elif isinstance(v, pd.Timedelta):
                row.append(v.to_pytimedelta())
            elif isinstance(v, np.generic):
                row.append(v.item())
            else:
                row.append(v)
        out.append(tuple(row))
    return out


def _text_rows(expected: pd.DataFrame) -> list:
    expected["trip_duration_seconds"] = expected["trip_duration"].dt.total_seconds().astype(int)
    return as_multiset(_rows(expected, green_deliveries.CLEANED_COLUMNS))


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_cleaned_trips_and_stored_outputs(spark, data_root, out_dir, data_set):
    data_dir = os.path.join(data_root, data_set)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {data_set} tables")
    raw = pd.read_parquet(f"{data_dir}/green_trips.parquet")
    cleaned = green_deliveries.green_clean_job_output(spark, data_dir)
    assert cleaned.columns == green_deliveries.CLEANED_COLUMNS
    assert as_multiset(cleaned.collect()) == _text_rows(pandas_clean(raw))
    paths = green_load.green_paths(spark, data_dir)
    flagged, lookup, quarantine = (spark.read.parquet(latest_build(spark, paths[n])) for n in ("clean", "lookup", "quarantine"))
    assert flagged.count() == cleaned.count() and "payment_type_Cash" in flagged.columns
    assert lookup.count() == cleaned.select("pu_location").distinct().dropna().count() + cleaned.select("do_location").distinct().dropna().count()
    assert quarantine.count() == len(raw) - green_ingest.type_green(spark.read.parquet(f"{data_dir}/green_trips.parquet")).count()


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_later_trips_follow_the_stored_fit(spark, data_root, out_dir, data_set):
    data_dir = os.path.join(data_root, data_set)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {data_set} tables")
    raw, fit, edge = pd.read_parquet(f"{data_dir}/green_trips.parquet"), {}, green_deliveries.LATER_FROM
    pandas_clean(raw, fit, until=edge)
    got = green_deliveries.green_clean_later_trips(spark, data_dir)
    assert as_multiset(got.collect()) == _text_rows(pandas_clean(raw, fit, since=edge))
    assert got.count() > 0


def test_a_fit_of_no_trips_changes_nothing(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    cleaned = green_deliveries.green_clean_later_trips(spark, data_dir, later_from="2000-01-01 00:00:00")
    assert cleaned.count() > 0 and cleaned.where("payment_type is null").count() > 0
    assert cleaned.where("pickup_loc_encoded is not null").count() == 0


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_every_step_of_the_cleaning_is_accounted_for(spark, data_root, out_dir, data_set):
    data_dir = os.path.join(data_root, data_set)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {data_set} tables")
    steps = green_deliveries.green_cleaning_audit(spark, data_dir).orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, 14))
    assert steps[0].rows_in == spark.read.parquet(f"{data_dir}/green_trips.parquet").count()
    assert all(a.rows_out == b.rows_in for a, b in zip(steps, steps[1:]))
    raw = pd.read_parquet(f"{data_dir}/green_trips.parquet")
    assert steps[-1].rows_out == len(pandas_clean(raw))
    changed = {s.rule: s.rows_changed for s in steps}
    assert changed["ingest"] == changed["passengers"] == changed["surcharge"] == 0
    assert all(0 < changed[r] for r in ("reconcile total", "missing values", "distance outliers", "amount outliers"))


def test_csv_ingest_sets_unreadable_fields_aside(spark, tmp_path):
    from taxilens.sources.sinks import write_csv

    good = dict.fromkeys(schemas.GREEN_COLUMNS, None) | {
        "vendor": " a\n,\"b\" ", "lpep_pickup_datetime": "2023-03-01 10:00:00", "lpep_dropoff_datetime": "2023-03-01 10:10:00",
        "pu_location": "", "fare_amount": "7.1", "tip_amount": "1e-3", "tolls_amount": "NaN"}
    # Made-up faults: an empty time, and texts in number fields.
    bad = [good | {"lpep_pickup_datetime": ""}, good | {"fare_amount": "7,1"}, good | {"extra": "1.0d"}, good | {"mta_tax": ""}]
    text = spark.createDataFrame([tuple(r.values()) for r in [good, good, *bad]], ", ".join(f"{c} string" for c in schemas.GREEN_COLUMNS))
    write_csv(text.toDF(*[c.replace("_", " ") for c in text.columns]), f"{tmp_path}/export")
    typed = green_ingest.ingest_green_csv(spark, f"{tmp_path}/export", f"{tmp_path}/out")
    rows = typed.collect()
    assert typed.schema == schemas.GREEN_TYPED_SCHEMA and len(rows) == 2
    assert (rows[0].vendor, rows[0].pu_location, rows[0].do_location, rows[0].fare_amount) == (good["vendor"], "", None, 7.1)
    left = green_ingest.read_quarantine(spark, f"{tmp_path}/out", text=True).collect()
    assert as_multiset(left) == as_multiset([tuple(r.values()) for r in bad])
    write_csv(text.drop("extra"), f"{tmp_path}/short")
    with pytest.raises(ValueError, match="extra"):
        green_ingest.ingest_green_csv(spark, f"{tmp_path}/short", f"{tmp_path}/none")
    assert not os.path.exists(f"{tmp_path}/none")
