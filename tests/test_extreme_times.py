"""A reading at either end of the range of event times stops no query."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlens.operators.patterns import episode_trace, number_before
from feedlens.plans import classify, traces
from feedlens.sources.topics import record_log
from feedlens.streaming import counts, jobs
from feedlens.streaming.alarms import alarms_after
from tests.conftest import normalise, tables

FIRST, LAST = -(1 << 63), (1 << 63) - 1


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up readings of one feverish visitor, many of them at the ends of time."""
    path = tmp_path_factory.mktemp("extreme")
    schema = pq.read_schema(os.path.join(tables("sf0.001"), "reading_log.parquet"))
    times = [FIRST] * 10 + [FIRST + 1, 0, 1, LAST - 1] + [LAST] * 10
    rows = [{"topic": "temps", "partition": 0, "offset": i, "key": None, "timestamp": i * 1_000_000,
             "value": b'{"name":"ab","age":61,"temp":39,"ct":"%d"}' % ct} for i, ct in enumerate(times)]
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path / "reading_log.parquet")
    shutil.copyfile(os.path.join(tables("sf0.001"), "temp_rules.parquet"), path / "temp_rules.parquet")
    return str(path), times


QUERIES = [traces.tumbling_max, traces.early_results, classify.classify_and_window, classify.window_collect,
           classify.window_members, classify.count_triggered_results, traces.lateness_profile]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_runs(spark, folder, query):
    assert query(spark, folder[0]).count() > 0


def test_matches_are_right(spark, folder):
    path, times = folder
    n = len(times)
    repeated = {(i, m) for i in range(n) for m in range(5, n - i + 1) if times[i + m - 1] - times[i] < 600_000}
    assert {(r.start_offset, r.n_rows) for r in traces.match_repeated(spark, path).collect()} == repeated
    consecutive = {(i, m) for i in range(n) for m in range(2, n - i) if times[i + m] - times[i] < 180_000}
    assert {(r.start_offset, r.n_a) for r in traces.match_consecutive(spark, path).collect()} == consecutive


def test_closing_number_may_be_the_smallest(spark):
    """The number before a closing reading's doesn't fit int when that is the smallest."""
    rows = [(1, "d", 7, 230), (2, "d", -(1 << 31), 220)]
    trace = episode_trace(spark.createDataFrame(rows, "seq bigint, device_id string, dt int, reading int"))
    assert [(r.start_dt, r.stop_dt) for r in trace.orderBy("seq").collect()] == [(7, None), (7, -(1 << 31))]
    closed = alarms_after(spark.createDataFrame(rows, "seq bigint, device_id string, dt int, reading int"), None)
    assert closed.select(number_before(closed.close.dt)).first()[0] == -(1 << 31)


def test_streams_go_on(spark, folder, tmp_path):
    """Each window stream takes the readings in and agrees with its batch query."""
    path, _ = folder
    rules = classify.rules(spark, path)
    out = str(tmp_path / "sliding")
    (jobs.classify_window_stream(record_log(spark, path, streaming=True), rules).writeStream.outputMode("update")
     .option("checkpointLocation", f"{out}-progress").trigger(availableNow=True)
     .foreachBatch(lambda b, i: b.write.mode("append").parquet(out)).start().awaitTermination())
    assert normalise(spark.read.parquet(out).collect()) == normalise(classify.classify_and_window(spark, path).collect())
    out = str(tmp_path / "triggered")
    counts.run_triggered_windows(record_log(spark, path, streaming=True), lambda: rules, out, f"{out}-state",
                                 f"{out}-progress", available_now=True).awaitTermination()
    got = spark.read.parquet(out).drop("batch")
    assert normalise(got.collect()) == normalise(classify.count_triggered_results(spark, path).collect())
    for lateness in (None, "1 hour"):
        tops = []
        q = jobs.early_window_max(record_log(spark, path, streaming=True), str(tmp_path / f"tops-{lateness}"),
                                  lambda b, i: tops.extend(b.collect()), interval="1 second", lateness=lateness)
        q.processAllAvailable()
        q.stop()
        assert tops and (lateness or normalise(tops) == normalise(traces.tumbling_max(spark, path).collect()))
