"""Physical plan shape: lookups are replicated, scans read only needed
columns, and batch queries stay on the JVM (no Python evaluation)."""

from __future__ import annotations

import pytest

from feedlens.plans import classify, devices, readings, staff, text, traces, wages
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [readings.decode_readings, readings.traffic_by_age_band, readings.json_to_map,
                 readings.encode_json, classify.range_classify, classify.classify_and_window,
                 classify.count_window, traces.running_distinct, traces.screening_dashboard,
                 traces.match_consecutive, traces.match_repeated, traces.early_results,
                 wages.session_sum, wages.wage_window_report, devices.device_anomaly_report,
                 text.word_count_to_csv, staff.employee_department_enrich]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_batch_plans(spark, query):
    text_plan = plan(query(spark, tables("sf0.001")))
    assert not any(node in text_plan for node in PYTHON_NODES)


def test_dimension_lookups_are_broadcast(spark):
    folder = tables("sf0.001")
    assert "BroadcastHashJoin" in plan(staff.employee_department_enrich(spark, folder))
    assert "BroadcastHashJoin" in plan(classify.file_lookup_enrich(spark, folder))
    assert "NestedLoopJoin" not in plan(classify.range_classify(spark, folder))


def test_scan_reads_only_needed_columns(spark):
    folder = tables("sf0.001")
    traffic = plan(readings.traffic_by_age_band(spark, folder))
    assert "key:binary" not in traffic and "timestamp:timestamp" not in traffic
    offsets = plan(readings.latest_offsets(spark, folder))
    assert "value:binary" not in offsets

