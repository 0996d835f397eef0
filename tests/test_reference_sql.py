"""Every query that SQL can state equals its DuckDB reference, on the sf0.01
tables and on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from feedlens.plans import classify, devices, ingest, readings, staff, text, traces, wages
from tests.conftest import duck, normalise, tables

CASES = [
    (readings.decode_readings, readings.DECODE_READINGS_SQL),
    (readings.widen_readings, readings.WIDEN_READINGS_SQL),
    (readings.traffic_by_age_band, readings.TRAFFIC_BY_AGE_BAND_SQL),
    (readings.band_hour_traffic, readings.BAND_HOUR_TRAFFIC_SQL),
    (readings.abnormal_by_hour, readings.ABNORMAL_BY_HOUR_SQL),
    (readings.visitor_age_profile, readings.VISITOR_AGE_PROFILE_SQL),
    (readings.visitor_registry, readings.VISITOR_REGISTRY_SQL),
    (readings.latest_offsets, readings.LATEST_OFFSETS_SQL),
    (readings.side_outputs, readings.SIDE_OUTPUTS_SQL),
    (readings.format_time, readings.FORMAT_TIME_SQL),
    (readings.record_key_query, readings.RECORD_KEY_SQL),
    (readings.union_all, readings.UNION_ALL_SQL),
    (classify.range_classify, classify.RANGE_CLASSIFY_SQL),
    (classify.classify_and_window, classify.CLASSIFY_AND_WINDOW_SQL),
    (classify.window_members, classify.WINDOW_MEMBERS_SQL),
    (classify.count_window, classify.COUNT_WINDOW_SQL),
    (classify.count_triggered_results, classify.COUNT_TRIGGERED_RESULTS_SQL),
    (classify.processing_time_window, classify.PROCESSING_TIME_WINDOW_SQL),
    (traces.running_min_max_count, traces.RUNNING_MIN_MAX_COUNT_SQL),
    (traces.running_distinct, traces.RUNNING_DISTINCT_SQL),
    (traces.abnormal_documents, traces.ABNORMAL_DOCUMENTS_SQL),
    (traces.screening_dashboard, traces.SCREENING_DASHBOARD_SQL),
    (traces.reading_document_index, traces.READING_DOCUMENT_INDEX_SQL),
    (traces.tumbling_max, traces.TUMBLING_MAX_SQL),
    (traces.lateness_profile, traces.LATENESS_PROFILE_SQL),
    (ingest.resumable_ingest, readings.DECODE_READINGS_SQL),
    (ingest.screening_abnormal_stream, traces.ABNORMAL_DOCUMENTS_SQL),
    (ingest.topic_gap_audit, ingest.TOPIC_GAP_AUDIT_SQL),
    (traces.match_consecutive, traces.MATCH_CONSECUTIVE_SQL),
    (traces.match_repeated, traces.MATCH_REPEATED_SQL),
    (wages.decode_wage_lines, wages.DECODE_WAGE_LINES_SQL),
    (wages.running_sum, wages.RUNNING_SUM_SQL),
    (wages.event_watermark, wages.EVENT_WATERMARK_SQL),
    (wages.tumbling_max_count, wages.TUMBLING_MAX_COUNT_SQL),
    (wages.tumbling_allowed_lateness, wages.TUMBLING_ALLOWED_LATENESS_SQL),
    (wages.wage_window_report, wages.WAGE_WINDOW_REPORT_SQL),
    (wages.session_sum, wages.SESSION_SUM_SQL),
    (devices.decode_device_lines, devices.DECODE_DEVICE_LINES_SQL),
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_to_csv, text.WORD_COUNT_TO_CSV_SQL),
    (text.scan_text, text.SCAN_TEXT_SQL),
    (staff.running_count_if, staff.RUNNING_COUNT_IF_SQL),
    (staff.employee_department_enrich, staff.EMPLOYEE_DEPARTMENT_ENRICH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, folder, query, sql):
    path = tables(folder)
    got = normalise(tuple(r) for r in query(spark, path).collect())
    expected = normalise(duck(path).execute(sql).fetchall())
    assert got == expected


def test_early_results_equal_reference_sql(spark):
    path = tables("sf0.001")
    got = normalise(tuple(r) for r in traces.early_results(spark, path).collect())
    expected = normalise(duck(path).execute(traces.EARLY_RESULTS_SQL).fetchall())
    assert got == expected
