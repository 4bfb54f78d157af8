"""Physical plans: no Python evaluation, broadcast lookups, pruned scans and
one scan per profile."""

from __future__ import annotations

import os
import re

import pytest

from taxilens.tasks import green_cleaning as gc
from taxilens.tasks import green_reports as gr
from taxilens.tasks import profiles as pr
from taxilens.tasks import yellow_reports as yr


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


NATIVE = [gc.drop_refund_mirrors, gc.repair_negative_fares, gc.impute_green_missing,
          gc.outlier_fences, gc.green_calendar_features, gc.coordinates_with_sentinel,
          gr.fare_by_day_hour, gr.toll_hotspots, gr.top_weekend_destination, gr.route_trip_counts,
          pr.describe_numeric, pr.describe_categorical, pr.missingness_breakdown,
          yr.yellow_frequency_codes, yr.yellow_top_weekend_route, yr.yellow_tip_by_party_size]


@pytest.mark.parametrize("query", NATIVE, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, small, capsys, query):
    plan = plan_text(query(spark, small), capsys)
    assert not re.search(r"EvalPython|PythonUDF|InPandas|InArrow", plan)


@pytest.mark.parametrize("query", [gr.toll_hotspots, gc.coordinates_with_sentinel, gc.resolve_locations],
                         ids=lambda q: q.__name__)
def test_gazetteer_lookups_are_broadcast(spark, small, capsys, query):
    plan = plan_text(query(spark, small), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query,tables", [(pr.green_column_profile, 1), (pr.yellow_missing_percentage, 1),
                                          (pr.skewness_report, 1), (pr.drop_all_null_columns, 2),
                                          (gc.outlier_counts, 1)],
                         ids=lambda q: getattr(q, "__name__", str(q)))
def test_profiles_scan_each_table_once(spark, small, capsys, query, tables):
    plan = plan_text(query(spark, small), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == tables


def test_scan_reads_only_needed_columns(spark, small, capsys):
    plan = plan_text(gr.fare_by_payment_label(spark, small), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<fare_amount:double,payment_type:string>"]


def test_top_k_is_not_a_full_sort(spark, small, capsys):
    plan = plan_text(gr.tolls_by_pickup_top15(spark, small), capsys)
    assert "TakeOrderedAndProject" in plan
