"""Streaming jobs equal their batch forms, also across a stop and restart.

The stored tables are replayed as files added in chunks; redelivered copies
of records are added on purpose.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.plans import devices as device_plans
from feedlens.plans import readings as reading_plans
from feedlens.plans import traces, wages
from feedlens.sinks.stores import TableStore
from feedlens.streaming import alarms, counts, jobs
from tests.conftest import normalise, tables
from tests.file_client import FileClient, file_client

SF = "sf0.001"


def chunked(table: str, order: str, parts: int, folder: str) -> list[str]:
    """Write a stored table as ``parts`` files in ``order``; return their paths."""
    t = pq.read_table(os.path.join(tables(SF), f"{table}.parquet")).sort_by(order)
    size = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def stream_of(spark, folder: str, like: str):
    schema = spark.read.parquet(os.path.join(tables(SF), f"{like}.parquet")).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run(query):
    query.awaitTermination()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="feedlens-stream-")


def test_ingest_resumes_without_loss_or_repeats(spark, work):
    staging = os.path.join(work, "staging")
    src = os.path.join(work, "src")
    os.makedirs(src)
    files = chunked("reading_log", "timestamp", 4, staging)
    table, rejects, ckpt = (os.path.join(work, n) for n in ("table", "rejects", "ckpt"))
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    run(jobs.ingest_readings(stream_of(spark, src, "reading_log"), table, rejects, ckpt,
                             available_now=True))
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    # Redelivered copies of the first chunk arrive after the restart.
    os.link(files[0], os.path.join(src, "redelivered-000.parquet"))
    query = jobs.ingest_readings(stream_of(spark, src, "reading_log"), table, rejects, ckpt,
                                 available_now=True)
    run(query)
    metrics = [p["observedMetrics"][jobs.INGEST_METRICS] for p in query.recentProgress
               if jobs.INGEST_METRICS in p.get("observedMetrics", {})]
    assert sum(m["records"] for m in metrics) == sum(m["valid"] + m["rejected"] for m in metrics) > 0
    got = spark.read.parquet(table).drop("batch")
    expected = reading_plans.decode_readings(spark, tables(SF))
    assert got.count() == expected.count()
    assert normalise(got.collect()) == normalise(expected.collect())
    rejected = spark.read.parquet(rejects).drop("batch")
    assert normalise(rejected.collect()) == normalise(reading_plans.decode_rejects(spark, tables(SF)).collect())


def test_wage_windows_stream_equals_batch(spark, work):
    src = os.path.join(work, "src")
    chunked("wage_feed", "offset", 3, src)
    # A made-up far-future line closes every window of the feed.
    closing = pq.read_table(os.path.join(tables(SF), "wage_feed.parquet")).slice(0, 1).to_pylist()
    closing[0].update(offset=10**9, line="ZZ,late,20991231235959,1")
    pq.write_table(pa.Table.from_pylist(closing, schema=pq.read_schema(
        os.path.join(tables(SF), "wage_feed.parquet"))), os.path.join(src, "zz-closing.parquet"))
    lines = stream_of(spark, src, "wage_feed")
    windows = jobs.wage_window_stream(lines, lateness="3650 days")
    out = os.path.join(work, "out")
    q = windows.writeStream.option("checkpointLocation", os.path.join(work, "ckpt")) \
        .foreachBatch(lambda b, i: b.write.mode("append").parquet(out)).trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(out).filter(F.col("country") != "ZZ")
    expected = wages.tumbling_max_count(spark, tables(SF))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_wage_job_writes_windows_and_rejects(spark, work):
    src, table, rejects = (os.path.join(work, n) for n in ("src", "windows", "rejects"))
    chunked("wage_feed", "offset", 3, src)
    for query in jobs.run_wage_windows(stream_of(spark, src, "wage_feed"), table, rejects, os.path.join(work, "ck"),
                                       available_now=True, lateness="3650 days", output_mode="update"):
        run(query)
    last = (spark.read.parquet(table).groupBy("country", "begin")
            .agg(F.max_by(F.struct("max_salary", "total_count", "end"), "batch").alias("r"))
            .select("country", "r.max_salary", "r.total_count", "begin", "r.end"))
    assert normalise(last.collect()) == normalise(wages.tumbling_max_count(spark, tables(SF)).collect())
    bad = spark.read.parquet(rejects).drop("batch")
    assert normalise(bad.collect()) == normalise(wages.wage_rejects(spark, tables(SF)).collect())


def test_device_episodes_stream_equals_batch(spark, work):
    staging = os.path.join(work, "staging")
    src = os.path.join(work, "src")
    os.makedirs(src)
    files = chunked("device_feed", "seq", 3, staging)
    owners = spark.read.parquet(os.path.join(tables(SF), "device_owners.parquet"))
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    os.link(files[0], os.path.join(src, "a.parquet"))
    run(alarms.run_device_report(stream_of(spark, src, "device_feed"), owners, table, ckpt,
                               available_now=True))
    for i, f in enumerate(files[1:]):
        os.link(f, os.path.join(src, f"b{i}.parquet"))
    run(alarms.run_device_report(stream_of(spark, src, "device_feed"), owners, table, ckpt,
                               available_now=True))
    got = spark.read.parquet(table).drop("batch")
    expected = device_plans.device_anomaly_report(spark, tables(SF))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_screening_job_documents_equal_batch(spark, work):
    staging = os.path.join(work, "staging")
    src = os.path.join(work, "src")
    os.makedirs(src)
    files = chunked("reading_log", "timestamp", 3, staging)
    stores = {n: os.path.join(work, n) for n in ("visitors", "traffic", "abnormal")}
    args = dict(state=os.path.join(work, "state"), checkpoint=os.path.join(work, "ckpt"),
                rejects=os.path.join(work, "rejects"), visitors=TableStore(stores["visitors"]),
                traffic_index=TableStore(stores["traffic"]),
                abnormal_index=TableStore(stores["abnormal"]), available_now=True)
    os.link(files[0], os.path.join(src, "a.parquet"))
    run(jobs.run_screening(stream_of(spark, src, "reading_log"), **args))
    for i, f in enumerate(files[1:]):
        os.link(f, os.path.join(src, f"b{i}.parquet"))
    run(jobs.run_screening(stream_of(spark, src, "reading_log"), **args))

    import json
    traffic = dict(TableStore(stores["traffic"]).values(spark).collect())
    got = sorted((k, d["age_range"], d["pv"], d["uv"], d["max_temp"])
                 for k, d in ((k, json.loads(v)) for k, v in traffic.items()))
    expected = sorted(tuple(r) for r in traces.screening_dashboard(spark, tables(SF)).collect())
    assert got == expected
    abnormal = dict(TableStore(stores["abnormal"]).values(spark).collect())
    got_ab = sorted((k, d["hour"], d["sum"], d["max_temp"])
                    for k, d in ((k, json.loads(v)) for k, v in abnormal.items()))
    assert got_ab == sorted(tuple(r) for r in traces.abnormal_documents(spark, tables(SF)).collect())
    members = {r.f for r in TableStore(stores["visitors"]).members(spark, "PersonName").collect()}
    expected_names = {r.name for r in reading_plans.visitor_registry(spark, tables(SF)).collect()}
    assert members == expected_names
    from feedlens.sources.stores import read_hash
    assert read_hash(spark, stores["visitors"], "PersonName").count() == len(expected_names)


def test_offsets_and_document_index(spark, work):
    src = os.path.join(work, "src")
    chunked("reading_log", "timestamp", 2, src)
    offsets_dir, index_dir = os.path.join(work, "offsets"), os.path.join(work, "index")
    run(jobs.track_offsets(stream_of(spark, src, "reading_log"), file_client(offsets_dir),
                           os.path.join(work, "ck1"), available_now=True))
    import json
    got = {k: json.loads(v)["offset"] for k, v in FileClient(offsets_dir).read().items()}
    expected = {f"{r.topic}{r.partition}": str(r.offset)
                for r in reading_plans.latest_offsets(spark, tables(SF)).collect()}
    assert got == expected
    run(jobs.index_readings(stream_of(spark, src, "reading_log"), file_client(index_dir),
                            os.path.join(work, "ck2"), available_now=True))
    docs = {k: json.loads(v) for k, v in FileClient(index_dir).read().items()}
    expected_docs = {r.doc_id: (r.name, r.age, r.temp, r.ct)
                     for r in traces.reading_document_index(spark, tables(SF)).collect()}
    assert {k: (d["name"], d["age"], d["temp"], d["ct"]) for k, d in docs.items()} == expected_docs


def test_classify_window_stream_equals_batch(spark, work):
    from feedlens.plans import classify as classify_plans
    src = os.path.join(work, "src")
    chunked("reading_log", "timestamp", 2, src)
    rules = spark.read.parquet(os.path.join(tables(SF), "temp_rules.parquet"))
    windows = jobs.classify_window_stream(stream_of(spark, src, "reading_log"), rules,
                                          lateness="3650 days")
    out = os.path.join(work, "out")
    # Update mode reports every window's latest value; the last report per window is final.
    q = (windows.writeStream.outputMode("update").option("checkpointLocation", os.path.join(work, "ck"))
         .foreachBatch(lambda b, i: b.withColumn("batch", F.lit(i)).write.mode("append").parquet(out))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = (spark.read.parquet(out).groupBy("classify", "window_start")
           .agg(F.max_by(F.struct("window_end", "count", "max_temp", "avg_temp"), "batch").alias("r"))
           .select("classify", "window_start", "r.*"))
    expected = classify_plans.classify_and_window(spark, tables(SF))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_count_window_stream_equals_batch(spark, work):
    from feedlens.plans import classify as classify_plans
    staging = os.path.join(work, "staging")
    src = os.path.join(work, "src")
    os.makedirs(src)
    files = chunked("reading_log", "timestamp", 3, staging)
    rules = spark.read.parquet(os.path.join(tables(SF), "temp_rules.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ck")

    def run_once():
        run(counts.run_count_windows(stream_of(spark, src, "reading_log"), lambda: rules, out, os.path.join(work, "state"), ckpt,
                                     available_now=True))

    os.link(files[0], os.path.join(src, "a.parquet"))
    run_once()
    for i, f in enumerate(files[1:]):
        os.link(f, os.path.join(src, f"b{i}.parquet"))
    run_once()
    got = spark.read.parquet(out).drop("batch")
    expected = classify_plans.count_window(spark, tables(SF))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_count_triggered_stream_equals_batch(spark, work):
    from feedlens.plans import classify as classify_plans
    staging = os.path.join(work, "staging")
    src = os.path.join(work, "src")
    os.makedirs(src)
    files = chunked("reading_log", "timestamp", 3, staging)
    rules = spark.read.parquet(os.path.join(tables(SF), "temp_rules.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, f"c{i}.parquet"))
        run(counts.run_triggered_windows(stream_of(spark, src, "reading_log"), lambda: rules, out, os.path.join(work, "state"),
                                         ckpt, n=2, available_now=True))
    got = spark.read.parquet(out).drop("batch")
    classified = classify_plans.classified(spark, tables(SF)).filter(F.col("classify").isNotNull())
    from feedlens.operators.windows import count_triggered
    from feedlens.plans.common import ARRIVAL
    expected = count_triggered(classified, ["classify"], 600_000, ARRIVAL, 2)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_early_window_max_last_reports_equal_batch(spark, work):
    src = os.path.join(work, "src")
    chunked("reading_log", "timestamp", 2, src)
    out = os.path.join(work, "out")
    q = jobs.early_window_max(
        stream_of(spark, src, "reading_log"), os.path.join(work, "ck"),
        lambda b, i: b.withColumn("batch", F.lit(i)).write.mode("append").parquet(out),
        interval="1 second", lateness="3650 days")
    q.processAllAvailable()
    q.stop()
    got = (spark.read.parquet(out).groupBy("age", "window_start")
           .agg(F.max_by(F.struct("window_end", "max_temp"), "batch").alias("r"))
           .select("age", "window_start", "r.window_end", "r.max_temp"))
    assert normalise(got.collect()) == normalise(traces.tumbling_max(spark, tables(SF)).collect())


def test_wage_sessions_stream_equals_batch(spark, work):
    src = os.path.join(work, "src")
    chunked("wage_feed", "offset", 3, src)
    # A made-up far-future line closes every session of the feed.
    closing = pq.read_table(os.path.join(tables(SF), "wage_feed.parquet")).slice(0, 1).to_pylist()
    closing[0].update(offset=10**9, line="ZZ,late,20991231235959,1")
    pq.write_table(pa.Table.from_pylist(closing, schema=pq.read_schema(
        os.path.join(tables(SF), "wage_feed.parquet"))), os.path.join(src, "zz-closing.parquet"))
    sessions = jobs.wage_session_stream(stream_of(spark, src, "wage_feed"), lateness="3650 days")
    out = os.path.join(work, "out")
    q = (sessions.writeStream.option("checkpointLocation", os.path.join(work, "ck"))
         .foreachBatch(lambda b, i: b.write.mode("append").parquet(out)).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out).filter(F.col("country") != "ZZ")
    assert normalise(got.collect()) == normalise(wages.session_sum(spark, tables(SF)).collect())


def test_arrival_windows_count_every_classified_reading(spark, work):
    from feedlens.plans import classify as classify_plans
    src = os.path.join(work, "src")
    chunked("reading_log", "timestamp", 2, src)
    rules = spark.read.parquet(os.path.join(tables(SF), "temp_rules.parquet"))
    out = os.path.join(work, "out")
    q = (jobs.arrival_window_stream(stream_of(spark, src, "reading_log"), rules)
         .writeStream.outputMode("update").option("checkpointLocation", os.path.join(work, "ck"))
         .foreachBatch(lambda b, i: b.withColumn("batch", F.lit(i)).write.mode("append").parquet(out))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    last = (spark.read.parquet(out).groupBy("classify", "window_start")
            .agg(F.max_by("count", "batch").alias("count")))
    per_class = {r.classify: r.total for r in last.groupBy("classify").agg(F.sum("count").alias("total")).collect()}
    expected = {r.classify: r.n for r in classify_plans.range_classify(spark, tables(SF))
                .filter(F.col("classify").isNotNull()).groupBy("classify").agg(F.count("*").alias("n")).collect()}
    assert per_class == expected


def test_changed_rules_apply_to_later_readings(spark, work):
    """Each run has rules of its own, which put all readings into one class."""
    staging, src = os.path.join(work, "staging"), os.path.join(work, "src")
    os.makedirs(src)
    files = chunked("reading_log", "timestamp", 2, staging)
    for name, file in zip("ab", files):
        os.link(file, os.path.join(src, f"{name}.parquet"))
        rules = spark.createDataFrame([("1", -(1 << 31), (1 << 31) - 1, name)], "id string, min_temp int, max_temp int, classify string")
        run(counts.run_count_windows(stream_of(spark, src, "reading_log"), lambda: rules, os.path.join(work, "out"),
                                     os.path.join(work, "state"), os.path.join(work, "ck"), n=1, available_now=True))
    got = {r.classify: r["count"] for r in spark.read.parquet(os.path.join(work, "out")).groupBy("classify").count().collect()}
    both = reading_plans.decode_readings(spark, tables(SF)).count()
    assert set(got) == {"a", "b"} and sum(got.values()) == both
