"""Queries without reference SQL, checked against independent computations
(DuckDB lists and lookups, and Python implementations of the escaping rules
and the Java string hash) over the sf0.01 tables."""

from __future__ import annotations

import hashlib
import json

from feedlens.plans import classify, readings, traces
from feedlens.plans.common import READINGS_SQL
from tests.conftest import duck, tables

FOLDER = "sf0.01"


def java_hash(text: str) -> int:
    h = 0
    for ch in text:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_abs_mod(h: int, n: int) -> int:
    a = h if h == -(1 << 31) else abs(h)
    r = abs(a) % n
    return -r if a < 0 else r


def html_safe_json_string(s: str) -> str:
    out = []
    short = {'"': '\\"', "\\": "\\\\", "\t": "\\t", "\b": "\\b", "\n": "\\n", "\r": "\\r", "\f": "\\f"}
    for ch in s:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20 or ch in "<>&='\u2028\u2029":
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def reading_rows():
    sql = READINGS_SQL + 'SELECT topic, "partition", "offset", name, age, temp, ct, "timestamp" FROM readings'
    return duck(tables(FOLDER)).execute(sql).fetchall()


def test_window_collect_equals_ordered_lists(spark):
    sql = classify.CLASSIFIED_SQL + """
    SELECT classify, ct - ct % 600000 AS b,
           list([name, CAST(age AS VARCHAR), CAST(temp AS VARCHAR), CAST(ct AS VARCHAR), classify]
                ORDER BY ct, topic, "partition", "offset") AS persons
    FROM classified WHERE classify IS NOT NULL AND classify <> '01' GROUP BY 1, 2
    """
    expected = {(c, b): [tuple(p) for p in persons]
                for c, b, persons in duck(tables(FOLDER)).execute(sql).fetchall()}
    got = {}
    for r in classify.window_collect(spark, tables(FOLDER)).collect():
        assert r.end == r.begin + 600_000
        got[(r.classify, r.begin)] = [(p.name, str(p.age), str(p.temp), str(p.ct), p.classify)
                                      for p in r.persons]
    assert got == expected


def test_file_lookup_equals_reparse(spark):
    sql = READINGS_SQL + """
    , notes AS (
      SELECT line_no, list_filter(regexp_split_to_array(line, '[,\\x20\\t\\n\\x0B\\f\\r]+'), lambda x: length(x) > 0) AS f
      FROM code_notes
    ), lookup AS (
      SELECT f[1] AS num, arg_max(f[2], line_no) AS remark FROM notes WHERE len(f) >= 2 GROUP BY 1
    ), ext AS (
      SELECT topic, "partition", "offset", name,
             CASE WHEN json_type(o, '$.num') = 'VARCHAR' THEN json_extract_string(o, '$.num') END AS num
      FROM readings WHERE topic = 'temps_ext'
    )
    SELECT e.topic, e."partition", e."offset", e.num, e.name, coalesce(l.remark, 'Unknown')
    FROM ext e LEFT JOIN lookup l ON e.num = l.num
    """
    expected = sorted(duck(tables(FOLDER)).execute(sql).fetchall())
    got = sorted(tuple(r) for r in classify.file_lookup_enrich(spark, tables(FOLDER)).collect())
    assert got == expected


def test_republish_equals_python(spark):
    latest = {}
    for topic, part, off, name, age, temp, ct, ts in reading_rows():
        key = hashlib.md5((name + str(ct)).encode("utf-8")).hexdigest()
        order = (ts, topic, part, off)
        if key not in latest or latest[key][0] < order:
            value = (f'{{"name":{html_safe_json_string(name)},"age":{age},"temp":{temp},'
                     f'"ct":"{ct}"}}')
            latest[key] = (order, value)
    expected = sorted(
        (k, v, java_abs_mod(java_hash(hashlib.md5(k.encode()).hexdigest()), 3))
        for k, (_, v) in latest.items())
    got = sorted(tuple(r) for r in traces.republish_readings(spark, tables(FOLDER)).collect())
    assert got == expected


def test_encode_json_round_trips(spark):
    expected = {(t, p, o): (name, age, temp, ct) for t, p, o, name, age, temp, ct, _ in reading_rows()}
    for r in readings.encode_json(spark, tables(FOLDER)).collect():
        name, age, temp, ct = expected[(r.topic, r.partition, r.offset)]
        assert r.json == (f'{{"name":{html_safe_json_string(name)},"age":{age},"temp":{temp},'
                          f'"ct":"{ct}"}}')
        assert json.loads(r.json) == {"name": name, "age": age, "temp": temp, "ct": str(ct)}


def test_approx_visitors_within_bounds(spark):
    sql = READINGS_SQL + """
    SELECT strftime(make_timestamp(ct * 1000), '%Y%m%d%H'), count(*), count(DISTINCT name)
    FROM readings GROUP BY 1
    """
    exact = {h: (pv, uv) for h, pv, uv in duck(tables(FOLDER)).execute(sql).fetchall()}
    rows = readings.approx_visitors_by_hour(spark, tables(FOLDER)).collect()
    assert {r.hour for r in rows} == set(exact)
    within_5 = 0
    for r in rows:
        pv, uv = exact[r.hour]
        assert r.pv == pv
        assert abs(r.uv_estimate - uv) <= 0.10 * uv
        within_5 += abs(r.uv_estimate - uv) <= 0.05 * uv
    assert within_5 >= 0.95 * len(rows)
