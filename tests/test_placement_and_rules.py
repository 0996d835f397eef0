"""Laws of row placement, range rules in large numbers, digests and episodes
against plain Python, and outputs that are read back."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.operators.lookups import classify_by_range, rule_intervals
from feedlens.operators.partitioning import at_random
from feedlens.plans import devices, placement, readings, text
from tests.conftest import normalise, tables

FOLDER = "sf0.01"


def test_equal_names_share_a_part(spark):
    parts = defaultdict(set)
    for r in placement.repartition_by_key(spark, tables(FOLDER)).collect():
        parts[r.name].add(r.part)
    assert all(len(p) == 1 for p in parts.values()) and len(set.union(*parts.values())) > 1


def test_parts_differ_by_one_row(spark):
    sizes = Counter(r.part for r in placement.rebalance(spark, tables(FOLDER)).collect())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1


@pytest.mark.parametrize("n", [2, 16])
def test_rescaled_parts(spark, n):
    rows = placement.rescale(spark, tables(FOLDER), n).collect()
    assert {r.part for r in rows} == set(range(n))
    assert len(rows) == readings.decode_readings(spark, tables(FOLDER)).count()


def test_random_parts_are_even(spark):
    sizes = Counter(r.part for r in at_random(spark.range(8000), 8).collect())
    assert len(sizes) == 8 and max(sizes.values()) < 1.2 * min(sizes.values())


def test_custom_and_single_parts(spark):
    assert all(r.part == r.temp % 4 for r in placement.partition_custom(spark, tables(FOLDER)).collect())
    assert {r.part for r in placement.gather(spark, tables(FOLDER)).collect()} == {0}


def test_digests(spark):
    log = pq.read_table(os.path.join(tables(FOLDER), "reading_log.parquet")).to_pylist()
    values = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in log}
    found = readings.digest_column(spark, tables(FOLDER)).collect()
    assert len(found) == len(values)
    for r in found:
        value = values[r.topic, r.partition, r.offset]
        for name in ("md5", "sha1", "sha256"):
            assert r[name] == (None if value is None else hashlib.new(name, value).digest())


@pytest.mark.parametrize("n", [50, 100_000])
def test_overlapping_rules(spark, n):
    r, top = random.Random(n), 1 << 31
    rules = [(str(i), *sorted(r.randrange(-500, 500) for _ in range(2)), f"c{i}") for i in range(n - 3)]
    rules += [(str(n), -top, -400, "low"), (str(n + 1), 450, top - 1, "high"), ("none", 0, 9, "no number")]
    values = [(v,) for v in [*range(-510, 510), -top, top - 1, None]]
    table = spark.createDataFrame(rules, "id string, min_temp int, max_temp int, classify string")
    found = classify_by_range(spark.createDataFrame(values, "temp int"), table).collect()
    order = sorted(rules, key=lambda x: (x[0].isdigit(), int(x[0]) if x[0].isdigit() else 0), reverse=True)
    winner = lambda v: next((c for _, low, high, c in order if low <= v < high), None)
    assert len(found) == len(values)
    assert all(x.classify == (None if x.temp is None else winner(x.temp)) for x in found)
    intervals = sorted(map(tuple, rule_intervals(table).filter("hi IS NOT NULL").collect()))
    assert all(a[1] <= b[0] for a, b in zip(intervals, intervals[1:]))
    assert all(c == winner(low) == winner(high - 1) for low, high, c in r.sample(intervals, 50))


def machine(rows):
    """The episode state after each reading, by a plain state machine."""
    state, out = {}, []
    for seq, device, dt, reading in sorted(rows):
        count, start = state.get(device, (0, None))
        stop = None
        if reading > 220:
            count, start = count + 1, dt if count == 0 else start
        elif reading == 220 and count:
            stop = dt - 1
        out.append((seq, device, dt, reading, count, start if count else None, stop))
        state[device] = (0, None) if stop is not None else (count, start)
    return out


def test_episodes_reports_and_fleet(spark, tmp_path):
    folder = tables(FOLDER)
    valid = [tuple(r) for r in devices.decode_device_lines(spark, folder).collect()]
    trace = machine(valid)
    assert sorted(map(tuple, devices.episode_trace(spark, folder).collect())) == trace
    owner = {r.device_id: r.uid for r in devices.owners(spark, folder).collect()}
    closed = [(owner.get(d), d, start, stop, n, seq) for seq, d, _, _, n, start, stop in trace if stop is not None]
    report = devices.device_anomaly_report(spark, folder).collect()
    assert normalise(report) == normalise(closed)

    # The same report from text files, whose line numbers take the place of seq.
    for name, order in (("device_feed", "seq"), ("device_owners", "line_no")):
        lines = pq.read_table(os.path.join(folder, f"{name}.parquet")).sort_by(order)["line"].to_pylist()
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    filed = devices.device_report_from_files(spark, str(tmp_path / "device_feed"), str(tmp_path / "device_owners"))
    assert normalise(filed.drop("close_seq").collect()) == normalise(r[:-1] for r in closed)

    fleet = {r.device_id: tuple(r)[1:] for r in devices.device_fleet_report(spark, folder).collect()}
    filed = devices.fleet_report_from_files(spark, *(str(tmp_path / n) for n in ("device_feed", "device_owners", "rejects")))
    assert {r.device_id: tuple(r)[1:] for r in filed.collect()} == fleet
    rejected = spark.read.parquet(str(tmp_path / "rejects")).select("reason", "line").collect()
    assert normalise(rejected) == normalise(devices.device_rejects(spark, folder).select("reason", "line").collect())
    own = defaultdict(list)
    for row in trace:
        own[row[1]].append(row)
    assert set(fleet) == set(own) | set(owner)
    for device, found in fleet.items():
        rows, dts = own[device], {r[2] for r in own[device]}
        done = [r[4] for r in rows if r[6] is not None]
        still = rows[-1][4:6] if rows and rows[-1][6] is None else (0, None)
        missing = max(dts) - min(dts) + 1 - len(dts) if dts else 0
        assert found == (owner.get(device), len(rows), missing, len(done), max(done, default=0), *still)


def test_written_outputs(spark, tmp_path):
    folder = tables("sf0.001")
    readings.write_side_outputs(spark, folder, str(tmp_path / "tags"))
    tagged = readings.side_outputs(spark, folder)
    back = spark.read.parquet(str(tmp_path / "tags")).select(*tagged.columns)
    assert normalise(back.collect()) == normalise(tagged.collect())
    text.write_word_counts(spark, folder, str(tmp_path / "counts"))
    pairs = spark.read.schema("word string, count bigint").csv(str(tmp_path / "counts"))
    assert pairs.count() == text.word_count_to_csv(spark, folder).count()
    assert pairs.filter(F.col("count").isNull()).isEmpty()
