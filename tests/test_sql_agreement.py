"""Each query that has a SQL statement of its result agrees with that
statement run on DuckDB over the same tables: same column names, same rows
as a multiset (floats to 6 decimals)."""

from __future__ import annotations

import os

import pytest

from helpers import as_multiset, duck
from taxilens.plans import fare_model, green_ingest, green_load, yellow_clean
from taxilens.streaming import jobs as streaming
from taxilens.tasks import fleet_reports as fr
from taxilens.tasks import green_cleaning as gc
from taxilens.tasks import green_reports as gr
from taxilens.tasks import profiles as pr
from taxilens.tasks import yellow_reports as yr

CASES = {
    "drop_exact_duplicates": (gc.drop_exact_duplicates, gc.DROP_EXACT_DUPLICATES_SQL),
    "drop_refund_mirrors": (gc.drop_refund_mirrors, gc.DROP_REFUND_MIRRORS_SQL),
    "repair_negative_fares": (gc.repair_negative_fares, gc.REPAIR_NEGATIVE_FARES_SQL),
    "reconcile_total": (gc.reconcile_total, gc.RECONCILE_TOTAL_SQL),
    "recompute_total": (gc.recompute_total, gc.RECOMPUTE_TOTAL_SQL),
    "impute_green_missing": (gc.impute_green_missing, gc.IMPUTE_GREEN_MISSING_SQL),
    "outlier_fences": (gc.outlier_fences, gc.OUTLIER_FENCES_SQL),
    "outlier_counts": (gc.outlier_counts, gc.OUTLIER_COUNTS_SQL),
    "treat_outliers": (gc.treat_outliers, gc.TREAT_OUTLIERS_SQL),
    "replace_outliers_with_percentiles": (gc.replace_outliers_with_percentiles,
                                          gc.REPLACE_OUTLIERS_WITH_PERCENTILES_SQL),
    "drop_impossible_trips": (gc.drop_impossible_trips, gc.DROP_IMPOSSIBLE_TRIPS_SQL),
    "cap_tolls_with_median": (gc.cap_tolls_with_median, gc.CAP_TOLLS_WITH_MEDIAN_SQL),
    "implausible_trips": (gc.implausible_trips, gc.IMPLAUSIBLE_TRIPS_SQL),
    "trip_duration_features": (gc.trip_duration_features, gc.TRIP_DURATION_FEATURES_SQL),
    "green_calendar_features": (gc.green_calendar_features, gc.GREEN_CALENDAR_FEATURES_SQL),
    "zone_label_lookup": (gc.zone_label_lookup, gc.ZONE_LABEL_LOOKUP_SQL),
    "zone_lookup_with_missing": (gc.zone_lookup_with_missing, gc.ZONE_LOOKUP_WITH_MISSING_SQL),
    "resolve_locations": (gc.resolve_locations, gc.RESOLVE_LOCATIONS_SQL),
    "coordinates_with_sentinel": (gc.coordinates_with_sentinel, gc.COORDINATES_WITH_SENTINEL_SQL),
    "duplicate_report": (gc.duplicate_report, gc.DUPLICATE_REPORT_SQL),
    "distance_by_day_hour": (gr.distance_by_day_hour, gr.DISTANCE_BY_DAY_HOUR_SQL),
    "fare_by_day_hour": (gr.fare_by_day_hour, gr.FARE_BY_DAY_HOUR_SQL),
    "tip_by_pickup_zone": (gr.tip_by_pickup_zone, gr.TIP_BY_PICKUP_ZONE_SQL),
    "tolls_by_pickup_top15": (gr.tolls_by_pickup_top15, gr.TOLLS_BY_PICKUP_TOP15_SQL),
    "toll_hotspots": (gr.toll_hotspots, gr.TOLL_HOTSPOTS_SQL),
    "fare_by_payment_label": (gr.fare_by_payment_label, gr.FARE_BY_PAYMENT_LABEL_SQL),
    "best_tip_zone": (gr.best_tip_zone, gr.BEST_TIP_ZONE_SQL),
    "worst_tip_zone": (gr.worst_tip_zone, gr.WORST_TIP_ZONE_SQL),
    "top_weekend_destination": (gr.top_weekend_destination, gr.TOP_WEEKEND_DESTINATION_SQL),
    "longest_trip_type": (gr.longest_trip_type, gr.LONGEST_TRIP_TYPE_SQL),
    "afternoon_fare": (gr.afternoon_fare, gr.AFTERNOON_FARE_SQL),
    "distance_by_trip_type": (gr.distance_by_trip_type, gr.DISTANCE_BY_TRIP_TYPE_SQL),
    "route_trip_counts": (gr.route_trip_counts, gr.ROUTE_TRIP_COUNTS_SQL),
    "distance_by_day_hour_matrix": (gr.distance_by_day_hour_matrix, gr.DISTANCE_BY_DAY_HOUR_MATRIX_SQL),
    "zone_hour_demand": (gr.zone_hour_demand, gr.ZONE_HOUR_DEMAND_SQL),
    "negative_fare_by_payment": (gr.negative_fare_by_payment, gr.NEGATIVE_FARE_BY_PAYMENT_SQL),
    "peak_extra_hours": (gr.peak_extra_hours, gr.PEAK_EXTRA_HOURS_SQL),
    "green_column_profile": (pr.green_column_profile, pr.GREEN_COLUMN_PROFILE_SQL),
    "yellow_missing_percentage": (pr.yellow_missing_percentage, pr.YELLOW_MISSING_PERCENTAGE_SQL),
    "describe_numeric": (pr.describe_numeric, pr.DESCRIBE_NUMERIC_SQL),
    "describe_categorical": (pr.describe_categorical, pr.DESCRIBE_CATEGORICAL_SQL),
    "categorical_value_counts": (pr.categorical_value_counts, pr.CATEGORICAL_VALUE_COUNTS_SQL),
    "missingness_breakdown": (pr.missingness_breakdown, pr.MISSINGNESS_BREAKDOWN_SQL),
    "skewness_report": (pr.skewness_report, pr.SKEWNESS_REPORT_SQL),
    "drop_all_null_columns": (pr.drop_all_null_columns, pr.DROP_ALL_NULL_COLUMNS_SQL),
    "yellow_fare_by_payment": (yr.yellow_fare_by_payment, yr.YELLOW_FARE_BY_PAYMENT_SQL),
    "yellow_distance_by_weekend": (yr.yellow_distance_by_weekend, yr.YELLOW_DISTANCE_BY_WEEKEND_SQL),
    "yellow_trips_by_weekday": (yr.yellow_trips_by_weekday, yr.YELLOW_TRIPS_BY_WEEKDAY_SQL),
    "yellow_busiest_weekday": (yr.yellow_busiest_weekday, yr.YELLOW_BUSIEST_WEEKDAY_SQL),
    "yellow_large_party_total": (yr.yellow_large_party_total, yr.YELLOW_LARGE_PARTY_TOTAL_SQL),
    "yellow_tip_by_party_size": (yr.yellow_tip_by_party_size, yr.YELLOW_TIP_BY_PARTY_SIZE_SQL),
    "yellow_top_weekend_route": (yr.yellow_top_weekend_route, yr.YELLOW_TOP_WEEKEND_ROUTE_SQL),
    "yellow_key_duplicate_count": (yr.yellow_key_duplicate_count, yr.YELLOW_KEY_DUPLICATE_COUNT_SQL),
    "yellow_fill_missing": (yr.yellow_fill_missing, yr.YELLOW_FILL_MISSING_SQL),
    "yellow_key_dedup": (yr.yellow_key_dedup, yr.YELLOW_KEY_DEDUP_SQL),
    "yellow_features": (yr.yellow_features, yr.YELLOW_FEATURES_SQL),
    "yellow_frequency_codes": (yr.yellow_frequency_codes, yr.YELLOW_FREQUENCY_CODES_SQL),
    "yellow_fare_estimate": (fare_model.yellow_fare_estimate, fare_model.YELLOW_FARE_ESTIMATE_SQL),
    "zone_flow_balance": (fr.zone_flow_balance, fr.ZONE_FLOW_BALANCE_SQL),
    "zones_to_geocode": (fr.zones_to_geocode, fr.ZONES_TO_GEOCODE_SQL),
    "zone_spelling_map": (fr.zone_spelling_map, fr.ZONE_SPELLING_MAP_SQL),
    "trip_column_cardinality": (fr.trip_column_cardinality, fr.TRIP_COLUMN_CARDINALITY_SQL),
    "tip_drivers": (fr.tip_drivers, fr.TIP_DRIVERS_SQL),
    "green_daily_revenue": (fr.green_daily_revenue, fr.GREEN_DAILY_REVENUE_SQL),
    "fleet_payment_summary": (yr.fleet_payment_summary, yr.FLEET_PAYMENT_SUMMARY_SQL),
}

WRITING_CASES = {
    "top_tip_zones": (gr.top_tip_zones, gr.TOP_TIP_ZONES_SQL),
    "tolls_by_dropoff_top15": (gr.tolls_by_dropoff_top15, gr.TOLLS_BY_DROPOFF_TOP15_SQL),
    "distance_by_pickup_hour": (gr.distance_by_pickup_hour, gr.DISTANCE_BY_PICKUP_HOUR_SQL),
    "green_ingest_typed": (green_ingest.green_ingest_typed, green_ingest.GREEN_INGEST_TYPED_SQL),
    "green_enrich_coordinates": (green_load.green_enrich_coordinates, gc.GREEN_ENRICH_COORDINATES_SQL),
    "green_warehouse_load": (green_load.green_warehouse_load, green_load.GREEN_WAREHOUSE_LOAD_SQL),
    "export_trips_by_month": (green_load.export_trips_by_month, green_load.EXPORT_TRIPS_BY_MONTH_SQL),
    "load_trips_if_absent": (green_load.load_trips_if_absent, green_ingest.GREEN_INGEST_TYPED_SQL),
    "stream_green_ingest": (streaming.stream_green_ingest, green_ingest.GREEN_INGEST_TYPED_SQL),
    "yellow_clean_job": (yellow_clean.yellow_clean_job, yellow_clean.YELLOW_CLEAN_JOB_SQL),
    "yellow_wide_lookup": (yellow_clean.yellow_wide_lookup, yellow_clean.YELLOW_WIDE_LOOKUP_SQL),
    "yellow_clean_lookup_long": (yellow_clean.yellow_clean_lookup_long, yellow_clean.YELLOW_CLEAN_LOOKUP_LONG_SQL),
    "green_by_yellow_codes": (fr.green_by_yellow_codes, fr.GREEN_BY_YELLOW_CODES_SQL),
    "stream_zone_hour_counts": (streaming.stream_zone_hour_counts, streaming.STREAM_ZONE_HOUR_COUNTS_SQL),
}

DATA_SETS = ("sf0.001", "odd")


def _data_dir(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _check(spark, data_dir, fn, sql):
    df = fn(spark, data_dir)
    rows, cols = df.collect(), df.columns
    res = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert [c.lower() for c in cols] == [c.lower() for c in expected_cols]
    assert len(rows) == len(expected)
    assert as_multiset(rows) == as_multiset(expected)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, data_set):
    fn, sql = CASES[name]
    _check(spark, _data_dir(data_root, data_set), fn, sql)


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_writing_query_matches_sql(spark, data_root, out_dir, name):
    fn, sql = WRITING_CASES[name]
    _check(spark, _data_dir(data_root, "sf0.001"), fn, sql)
