"""Live jobs, stopped and resumed on the way, give what a plain pass over the whole
feed gives."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from feedlens.operators.decode import decode_readings, parse_owner_lines
from feedlens.plans import common, devices, ingest, live, readings, wages
from feedlens.session import checkpoint_dir
from feedlens.sources.replay import replay
from feedlens.streaming import alerts, sequences
from feedlens.tables import load
from tests.conftest import duck, normalise, tables

FOLDERS = ["sf0.001", "odd"]


def firings(lines: list) -> list[tuple]:
    """The log of wage windows, row by row."""
    windows, fired, log, reached = {}, {}, [], None

    def fire(key, by):
        fired[key] = fired.get(key, 0) + 1
        held = windows[key]
        log.append((key[0], key[1], key[1] + 10_000, fired[key], by, max(held), len(held)))

    for r in sorted(lines, key=lambda r: r.offset):
        key = (r.country, r.ct - r.ct % 10_000)
        last = key[1] + 9_999
        if reached is not None and last <= reached:
            if last + 5_000 > reached:
                windows.setdefault(key, []).append(r.salary)
                fire(key, r.offset)
            continue
        windows.setdefault(key, []).append(r.salary)
        before, reached = reached, max(r.ct, r.ct if reached is None else reached)
        for k in windows:
            if k not in fired and k[1] + 9_999 <= reached:
                fire(k, r.offset)
    for k in windows:
        if k not in fired:
            fire(k, None)
    return log


@pytest.mark.parametrize("folder", FOLDERS)
def test_wage_window_firings(spark, folder):
    got = live.wage_window_firings(spark, tables(folder)).collect()
    assert normalise(got) == normalise(firings(wages.decode_wage_lines(spark, tables(folder)).collect()))
    last = {(r.country, r.begin): r for r in sorted(got, key=lambda r: r.firing)}
    assert normalise((r.country, r.max_salary, r.total_count, r.begin, r.end) for r in last.values()) == \
        normalise(wages.tumbling_allowed_lateness(spark, tables(folder)).collect())


def fever_alerts(rows: list) -> list[tuple]:
    names, found = {}, []
    for r in rows:
        if r.temp >= 37:
            names.setdefault(r.name, []).append((r.ct, r.topic, r.partition, r.offset, r.temp))
    for name, hot in names.items():
        hot.sort()
        stretch = []
        for i in range(len(hot) - 4):
            if hot[i + 4][0] - hot[i][0] < 600_000:
                if stretch and stretch[-1][1] >= i:
                    stretch[-1][1] = i + 4
                else:
                    stretch.append([i, i + 4])
        found += [(name, hot[a][0], hot[b][0], hot[a + 4][0], b - a + 1, max(h[4] for h in hot[a:b + 1])) for a, b in stretch]
    return found


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_fever_alerts(spark, folder):
    expected = fever_alerts(readings.decode_readings(spark, tables(folder)).collect())
    assert normalise(live.fever_alert_stream(spark, tables(folder)).collect()) == normalise(expected)
    assert expected or folder != "sf0.01"


def test_fever_alerts_with_bounded_state(spark, tmp_path):
    """Blocks that the watermark has passed leave the state; what they gave stays."""
    out, log = str(tmp_path / "parts"), common.records(spark, tables("sf0.001"))
    replay(log, "timestamp", str(tmp_path / "feed"), lambda s: [alerts.run_fever_alerts(
        s, out, str(tmp_path / "progress"), lateness="2 days", available_now=True)])
    got = alerts.alerts(spark.read.parquet(out)).select("name", "first_ct", "last_ct", "raised_ct", "readings", "max_temp")
    assert normalise(got.collect()) == normalise(fever_alerts(readings.decode_readings(spark, tables("sf0.001")).collect()))


def test_parts_of_an_alert_across_blocks(spark):
    """Made-up readings, a minute apart, around the end of a block."""
    edge = alerts.BLOCK_MS
    hot = spark.range(6).selectExpr("'v' AS name", f"{edge} + (id - 2) * 60000 AS ct", "'t' AS topic", "0 AS partition",
                                    "id AS offset", "int(37 + id) AS temp")
    parts = alerts.alert_parts(alerts.in_blocks(hot, 600_000), 5, 600_000).orderBy("block").collect()
    assert [(r.block, r.begins, r.first_ct, r.raised_ct, r.readings, r.max_temp) for r in parts] == [
        (0, True, edge - 120_000, edge + 120_000, 2, 38), (edge, False, edge, None, 4, 42)]


def test_screening_writes_each_document_once(spark, tmp_path):
    """However the stored files are ordered, no record of the replay comes late."""
    log = spark.read.parquet(f"{tables('sf0.001')}/reading_log.parquet")
    for newest_first in (True, False):
        half = F.col("timestamp") > F.lit("2026-05-11").cast("timestamp")
        log.filter(half if newest_first else ~half).coalesce(1).write.mode("append").parquet(f"{tmp_path}/reading_log.parquet")
    before = set(glob.glob(f"{checkpoint_dir(spark)}/screening-*"))
    documents = ingest.screening_abnormal_stream(spark, str(tmp_path)).count()
    run, = set(glob.glob(f"{checkpoint_dir(spark)}/screening-*")) - before
    assert spark.read.parquet(f"{run}/abnormal/values").count() == documents > 0
    assert len(glob.glob(f"{run}/state/readings/batch=*")) == 3


def letter_runs(rows: list) -> list[tuple]:
    rows = sorted(rows, key=lambda r: (r.ct, r.topic, r.partition, r.offset))
    found = []
    for i, first in enumerate(rows):
        for j in range(i, len(rows)):
            if rows[j].ct - first.ct >= 180_000:
                break
            if j - i >= 2:
                found.append((first.topic, first.partition, first.offset, j - i, first.ct, rows[j].ct))
            if rows[j].name[:1] not in ("a", "b", "c"):
                break
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_letter_runs(spark, folder):
    expected = letter_runs(readings.decode_readings(spark, tables(folder)).collect())
    assert normalise(live.letter_run_stream(spark, tables(folder)).collect()) == normalise(expected)


def test_late_readings_change_runs(spark, tmp_path):
    """Made-up readings around the edge of a block. Of two late ones, the first parts a run
    and the second starts one in the block before."""
    edge = 3 * sequences.BLOCK_MS
    sent = [("a", edge - 50_000), ("b", edge + 10_000), ("c", edge + 20_000), ("d", edge + 40_000),
            ("x", edge + 15_000), ("a", edge - 60_000), ("b", (1 << 63) - 1), ("a", -(1 << 63))]
    log = spark.createDataFrame(
        [("temps", 0, i, b'{"name":"%s","age":61,"temp":36,"ct":"%d"}' % (n.encode(), ct)) for i, (n, ct) in enumerate(sent)],
        "topic string, partition int, offset bigint, value binary")
    log = log.select("topic", "partition", "offset", F.timestamp_seconds("offset").alias("timestamp"),
                     F.lit(None).cast("binary").alias("key"), "value")
    at = str(tmp_path)
    is_a = F.substring("name", 1, 1).isin("a", "b", "c")
    replay(log, "offset", f"{at}/feed", lambda s: [sequences.run_consecutive_matches(
        s, is_a, f"{at}/runs", f"{at}/state", f"{at}/rejects", f"{at}/checkpoint", available_now=True)], pieces=4)
    got = sequences.matches(*(spark.read.parquet(f"{at}/runs/{name}") for name in ("blocks", "matches")))
    expected = letter_runs(decode_readings(log).collect())
    assert expected and normalise(got.collect()) == normalise(expected)


def board(rows: list) -> list[tuple]:
    """The board's writings, tick by tick."""
    hours, found = {}, []
    for r in rows:
        hours.setdefault(("01" if r.age < 60 else "02", max(r.ct - r.ct % 3_600_000, -(1 << 63))), []).append(r)
    arrivals = [r.ms for r in rows]
    stop = min(t for t in range(max(arrivals) + 1, max(arrivals) + 10_001) if t % 10_000 == 2_000)
    for (band, start), held in hours.items():
        end = start + 3_600_000
        times = [(t, "early") for t in range(start + 2_000, end, 10_000)] if min(arrivals) - 3_600_000 < start < stop else []
        times.append((end, "final"))
        times += [(t, "late") for t in sorted({r.ms // 10_000 * 10_000 + (2_000 if r.ms % 10_000 < 2_000 else 12_000)
                                               for r in held if r.ms >= end})]
        for at, kind in times:
            shown = [r for r in held if r.ms < at]
            if shown and at <= stop:
                found.append((band, start, at, kind, len(shown), len({r.name for r in shown}), max(r.temp for r in shown)))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_traffic_board(spark, folder):
    rows = common.readings(spark, tables(folder)).withColumn("ms", F.unix_millis("timestamp")).collect()
    assert normalise(live.live_traffic_board(spark, tables(folder)).collect()) == normalise(board(rows))


def device_alarms(rows: list, owner_lines: list) -> list[tuple]:
    found, now = [], {}
    for r in sorted(rows, key=lambda r: r.seq):
        alarm = now.get(r.device_id)
        if r.reading > 220:
            if alarm is None:
                owners = [o for o in owner_lines if o.device_id == r.device_id and 100 * o.line_no <= r.seq]
                uid = max(owners, key=lambda o: o.line_no).uid if owners else None
                alarm = now[r.device_id] = [r.device_id, r.seq, r.dt, None, None, 0, r.reading, uid]
                found.append(alarm)
            alarm[5] += 1
            alarm[6] = max(alarm[6], r.reading)
        elif r.reading == 220 and alarm:
            alarm[3:5] = r.seq, r.dt - 1
            del now[r.device_id]
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_alarms(spark, folder):
    owner_lines = parse_owner_lines(load(spark, tables(folder), "device_owners")).collect()
    expected = device_alarms(devices.devices(spark, tables(folder)).collect(), owner_lines)
    assert normalise(live.device_alarm_stream(spark, tables(folder)).collect()) == normalise(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_health(spark, folder):
    got = ingest.feed_health_report(spark, tables(folder)).withColumn("hour", F.col("hour").cast("timestamp_ntz")).collect()
    assert normalise(got) == normalise(duck(tables(folder)).sql(ingest.FEED_HEALTH_REPORT_SQL).fetchall())


def test_preview_prints_rows_of_every_batch(spark, capsys):
    rows = live.console_preview(spark, tables("sf0.001"))
    assert rows.drop("label").exceptAll(readings.decode_readings(spark, tables("sf0.001"))).isEmpty()
    printed = [x for x in capsys.readouterr().out.splitlines() if x.startswith("readings> ")]
    assert len(printed) == 3 * live.PREVIEW_ROWS and "'temp'" in printed[0]
