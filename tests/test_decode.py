"""Strict decoding of record values, JSON maps, JSON encoding and text lines.

All record values here are made up for the tests, including the malformed ones.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.operators.decode import (
    decode_device_lines, decode_readings, decode_record_values, decode_rejects, decode_wage_lines,
    parse_lookup_lines, parse_owner_lines,
)

SCHEMA = ("topic string, partition int, offset long, key binary, value binary, "
          "timestamp timestamp")


def records(spark, values):
    data = [("t", 0, i, None, None if v is None else bytearray(v), None) for i, v in enumerate(values)]
    return spark.createDataFrame(data, SCHEMA)


def decoded(spark, values):
    out = decode_record_values(records(spark, values)).orderBy("offset").collect()
    return [(r.reason, r.name, r.age, r.temp, r.ct) for r in out]


def test_valid_forms(spark):
    got = decoded(spark, [
        b'{"name":"ab","age":61,"temp":38,"ct":"1596599266000"}',
        b'{"name":"Ab ","age":"61","temp":"-5","ct":1596599266000,"extra":{"x":[1,2]}}',
        b' {"name" : "x", "age" : 1 , "temp" : 2 , "ct" : 3 } ',
        b'{"name":"\\u00e9\\"q","age":1,"temp":2,"ct":3}',
        b'{"name":"x","age":1,"age":7,"temp":2,"ct":3}',
    ])
    assert got == [
        (None, "ab", 61, 38, 1596599266000),
        (None, "Ab ", 61, -5, 1596599266000),
        (None, "x", 1, 2, 3),
        (None, 'é"q', 1, 2, 3),
        (None, "x", 7, 2, 3),
    ]


def test_reject_reasons_in_order(spark):
    got = [r[0] for r in decoded(spark, [
        None,
        b"",
        b"not json",
        b'{"name":"x","age":1,"temp":2,"ct":3',
        b'{"name":"x","age":1,"temp":2,"ct":3} trailing',
        b'{"name":"x","age":1,"temp":2,"ct":3}{"a":1}',
        b'[{"name":"x","age":1,"temp":2,"ct":3}]',
        b"{'name':'x','age':1,'temp':2,'ct':3}",
        b'\xff{"name":"x","age":1,"temp":2,"ct":3}',
        b'{"age":1,"temp":2,"ct":3}',
        b'{"name":null,"age":1,"temp":2,"ct":3}',
        b'{"name":"","age":1,"temp":2,"ct":3}',
        b'{"name":12,"age":1,"temp":2,"ct":3}',
        b'{"name":"x","age":1,"temp":36.5,"ct":3}',
        b'{"name":"x","age":1,"temp":"n/a","ct":3}',
        b'{"name":"x","age":1,"temp":2,"ct":""}',
        b'{"name":"x","age":1,"temp":2,"ct":"1e3"}',
        b'{"name":"x","age":1,"temp":2,"ct":1e3}',
        b'{"name":"x","age":" 1","temp":2,"ct":3}',
        b'{"name":"x","age":2147483648,"temp":2,"ct":3}',
        b'{"name":"x","age":1,"temp":2}',
        b'{"name":"x","age":true,"temp":2,"ct":3}',
    ])]
    assert got == ["null_value", "not_object", "not_object", "not_object", "not_object",
                   "not_object", "not_object", "not_object", "not_object",
                   "bad_name", "bad_name", "bad_name", "bad_name",
                   "bad_number", "bad_number", "bad_number", "bad_number", "bad_number",
                   "bad_number", "bad_number", "bad_number", "bad_number"]


def test_valid_and_rejects_partition_distinct_records(spark):
    values = [b'{"name":"a","age":1,"temp":2,"ct":3}', b"junk"]
    # A redelivered copy: same identity, identical content.
    data = [("t", 0, 0, None, bytearray(values[0]), None), ("t", 0, 0, None, bytearray(values[0]), None),
            ("t", 0, 1, None, bytearray(values[1]), None)]
    recs = spark.createDataFrame(data, SCHEMA)
    assert decode_readings(recs, extra=()).count() == 1
    rej = decode_rejects(recs).collect()
    assert [(r.offset, r.reason, r.value) for r in rej] == [(1, "not_object", "junk")]


def test_json_to_map(spark):
    df = spark.createDataFrame(
        [('{"s":"x","n":12,"b":true,"z":null,"o":{"a": [1, 2]}}',), ('{"a":1,"a":2}',), ("[1]",),
         ("oops",)], "t string")
    out = [r[0] for r in df.select(J.json_to_map(F.col("t"))).collect()]
    assert out[0] == {"s": "x", "n": "12", "b": "true", "z": None, "o": '{"a":[1,2]}'}
    assert out[1:] == [None, None, None]


def test_encode_json_escapes(spark):
    names = ["ab", 'q"b\\', "t\tn\nr\rf\fb\b", "<a&b='c'>", "  ", "\x01", "é"]
    df = spark.createDataFrame([(n, 61, 38, 1596599266000) for n in names],
                               "name string, age int, temp int, ct long")
    out = [r[0] for r in df.select(J.encode_reading_json(F.col("name"), F.col("age"), F.col("temp"),
                                                         F.col("ct"))).collect()]
    assert out[0] == '{"name":"ab","age":61,"temp":38,"ct":"1596599266000"}'
    assert out[1].startswith('{"name":"q\\"b\\\\"')
    assert out[2].startswith('{"name":"t\\tn\\nr\\rf\\fb\\b"')
    assert out[3].startswith('{"name":"\\u003ca\\u0026b\\u003d\\u0027c\\u0027\\u003e"')
    assert out[4].startswith('{"name":"\\u2028\\u2029"')
    assert out[5].startswith('{"name":"\\u0001"')
    assert out[6].startswith('{"name":"é"')
    for text in out:
        assert json.loads(text)["age"] == 61


def test_encode_json_keeps_nulls(spark):
    df = spark.createDataFrame([(None, None, None, None)], "name string, age int, temp int, ct long")
    out = df.select(J.encode_reading_json(F.col("name"), F.col("age"), F.col("temp"), F.col("ct"))).first()[0]
    assert out == '{"name":null,"age":null,"temp":null,"ct":null}'


def test_wage_lines(spark):
    lines = [" CN , ab ,20260505015815, 4630 ", "cn,x,20260505015815,-5", "", "CN,x,20260505015815",
             "CN,x,20260505015815,1,2", "CN,,20260505015815,1", "CN,x,2026-05-05 01:58,1",
             "CN,x,20260505015860,1", "CN,x,20260231000000,1", "CN,x,20260505015815,123k"]
    df = spark.createDataFrame(list(enumerate(lines)), "offset long, line string")
    out = decode_wage_lines(df).orderBy("offset").collect()
    assert [(r.country, r.name, r.ct, r.salary) for r in out[:2]] == [
        ("CN", "ab", 1777946295000, 4630), ("cn", "x", 1777946295000, -5)]
    assert [r.reason is None for r in out] == [True, True] + [False] * 8


def test_device_lines(spark):
    lines = ["dev-1,12,230", " dev-1 , 13 , ", "dev-1,14,  ", "dev-1,12x,230", "dev-1,1,230.0",
             "dev-1,1", ",1,230", "dev-1,-2,-3"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    out = decode_device_lines(df).orderBy("seq").collect()
    assert [(r.device_id, r.dt, r.reading) for r in out if r.reason is None] == [
        ("dev-1", 12, 230), ("dev-1", 13, 220), ("dev-1", 14, 220), ("dev-1", -2, -3)]
    assert sum(r.reason is not None for r in out) == 4


def test_lookup_files(spark):
    owners = spark.createDataFrame([(0, " u1 , dev-1 "), (1, "u2;dev-2"), (2, ""), (3, "u3,dev-1")],
                                   "line_no long, line string")
    assert [tuple(r) for r in parse_owner_lines(owners).orderBy("line_no").collect()] == [
        (0, "u1", "dev-1"), (3, "u3", "dev-1")]
    notes = spark.createDataFrame([(0, "P00001 escort"), (1, "P00002,,vip extra"), (2, "P00003"), (3, "\tP00004\tstudent")],
                                  "line_no long, line string")
    assert [tuple(r) for r in parse_lookup_lines(notes).orderBy("line_no").collect()] == [
        (0, "P00001", "escort"), (1, "P00002", "vip"), (3, "P00004", "student")]


def test_json_to_map_keeps_number_text(spark):
    df = spark.createDataFrame([('{"a":1.50,"b":1e2,"c":-0,"d":"1.50","k\\"q":2.0}',)], "t string")
    out = df.select(J.json_to_map(F.col("t"))).first()[0]
    assert out == {"a": "1.50", "b": "1e2", "c": "-0", "d": "1.50", 'k"q': "2.0"}
