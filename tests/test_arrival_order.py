"""Streaming jobs give the same results in whatever order record files arrive,
with redelivered copies and across restarts."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedlens.plans import classify, readings, traces
from feedlens.sinks.stores import TableStore
from feedlens.streaming import jobs
from tests.conftest import normalise, tables
from tests.test_streaming import SF, run, stream_of


def by_partition(log):
    """One file for each topic partition, as topics are commonly archived."""
    keys = log.select(["topic", "partition"]).group_by(["topic", "partition"]).aggregate([]).to_pylist()
    return [log.filter(pc.and_(pc.equal(log["topic"], k["topic"]), pc.equal(log["partition"], k["partition"])))
            for k in sorted(keys, key=str)]


def newest_first(log):
    log, third = log.sort_by("timestamp"), -(-log.num_rows // 3)
    return [log.slice(i * third, third) for i in (2, 1, 0)]


LAYOUTS = {"by partition": by_partition, "newest first": newest_first}


class Feed:
    """A folder that record files are added to, oldest name first."""

    def __init__(self, spark, folder: str, parts: list):
        self.spark, self.folder, self.parts = spark, folder, parts
        os.makedirs(folder)

    def deliver(self, parts) -> None:
        for part in parts:
            path = os.path.join(self.folder, f"{len(os.listdir(self.folder)):03d}.parquet")
            pq.write_table(part, path)
            os.utime(path, (1e9 + len(os.listdir(self.folder)),) * 2)

    def run_twice(self, start) -> None:
        """Half the files, a stop, then the others and a copy of the first."""
        half = len(self.parts) // 2
        for parts in (self.parts[:half], [*self.parts[half:], self.parts[0]]):
            self.deliver(parts)
            run(start(stream_of(self.spark, self.folder, "reading_log")))


@pytest.fixture(params=LAYOUTS)
def feed(request, spark, tmp_path):
    log = pq.read_table(os.path.join(tables(SF), "reading_log.parquet"))
    return Feed(spark, str(tmp_path / "feed"), LAYOUTS[request.param](log))


def test_ingest(feed, spark, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    feed.run_twice(lambda s: jobs.ingest_readings(s, table, rejects, str(tmp_path / "ck"), available_now=True))
    for path, query in ((table, readings.decode_readings), (rejects, readings.decode_rejects)):
        got = spark.read.parquet(path).drop("batch").collect()
        assert normalise(got) == normalise(query(spark, tables(SF)).collect())


def test_visitors_and_documents(feed, spark, tmp_path):
    names, docs = str(tmp_path / "names"), str(tmp_path / "docs")

    def start(stream):
        run(jobs.register_visitors(stream, TableStore(names), str(tmp_path / "ck1"), available_now=True))
        return jobs.index_readings(stream, TableStore(docs), str(tmp_path / "ck2"), available_now=True)

    feed.run_twice(start)
    assert {r.f for r in TableStore(names).members(spark, "PersonName").collect()} == {r.name for r in readings.visitor_registry(spark, tables(SF)).collect()}
    got = {k: tuple(json.loads(v).values()) for k, v in TableStore(docs).values(spark).collect()}
    assert got == {r.doc_id: tuple(r)[1:] for r in traces.reading_document_index(spark, tables(SF)).collect()}


def test_screening(feed, spark, tmp_path):
    stores = {n: str(tmp_path / n) for n in ("visitors", "traffic", "abnormal")}
    feed.run_twice(lambda s: jobs.run_screening(
        s, state=str(tmp_path / "state"), checkpoint=str(tmp_path / "ck"), rejects=str(tmp_path / "rejects"),
        visitors=TableStore(stores["visitors"]), traffic_index=TableStore(stores["traffic"]),
        abnormal_index=TableStore(stores["abnormal"]), available_now=True))
    for name, query in (("traffic", traces.screening_dashboard), ("abnormal", traces.abnormal_documents)):
        got = sorted((k, *json.loads(v).values()) for k, v in TableStore(stores[name]).values(spark).collect())
        assert got == sorted(map(tuple, query(spark, tables(SF)).collect()))


def test_sliding_windows_count_late_readings(feed, spark, tmp_path):
    rules, seen = classify.rules(spark, tables(SF)), {}
    feed.run_twice(lambda s: jobs.classify_window_stream(s, rules).writeStream.outputMode("update")
                   .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True)
                   .foreachBatch(lambda b, i: seen.update({(r[0], r[1]): tuple(r) for r in b.collect()})).start())
    assert sorted(seen.values()) == sorted(map(tuple, classify.classify_and_window(spark, tables(SF)).collect()))


def test_missing_state_is_an_error(feed, spark, tmp_path):
    def start(stream):
        return jobs.ingest_readings(stream, str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "ck"), available_now=True)

    feed.deliver(feed.parts[:1])
    run(start(stream_of(spark, feed.folder, "reading_log")))
    shutil.rmtree(tmp_path / "ck" / "identities")
    feed.deliver(feed.parts[1:2])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(start(stream_of(spark, feed.folder, "reading_log")))
