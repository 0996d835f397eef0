"""Boundary cases of the operators on small tables built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.functions.hashing import java_string_hash, record_key, route_partition
from feedlens.functions.time import HOUR, format_epoch_ms
from feedlens.operators import aggregates as A
from feedlens.operators import lookups as L
from feedlens.operators import patterns as P
from feedlens.operators import windows as W
from feedlens.operators.decode import decode_record_values
from feedlens.operators.routing import connect, tag_outputs
from feedlens.operators.running import Running, first_occurrence_count, running
from feedlens.plans.text import tokens


def rows(df, *cols, order=None):
    df = df.select(*cols) if cols else df
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_running_count_trace_and_final(spark):
    words = "java go python go java java".split()
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "seq long, word string")
    traced = running(df, ["word"], ["seq"], [Running("n", "count", F.lit(True))], blocks=2)
    assert [r.n for r in traced.orderBy("seq").collect()] == [1, 1, 1, 2, 2, 3]
    final = dict(rows(A.word_counts(df)))
    assert final == {"java": 3, "go": 2, "python": 1}


def test_tokens_drop_empty_and_keep_case(spark):
    df = spark.createDataFrame([(1, "a, b  A"), (2, " ,\t"), (3, "")], "line_no long, line string")
    assert rows(tokens(df), "word", order=["line_no", "pos"]) == [("a",), ("b",), ("A",)]


def test_side_outputs_overlap(spark):
    df = spark.createDataFrame([(1, 59, 37), (2, 60, 37), (3, 59, 38), (4, 60, 38)],
                               "id int, age int, temp int")
    tagged = tag_outputs(df)
    by_tag = {}
    for r in tagged.collect():
        by_tag.setdefault(r.tag, set()).add(r.id)
    assert by_tag == {"main": {1, 2, 3, 4}, "old": {2, 4}, "abnormal": {3, 4}}


def test_decode_and_hour_of_sample_reading(spark):
    value = b'{"name":"ab","age":61,"temp":38,"ct":"1596599266000"}'
    df = spark.createDataFrame([("t", 0, 1, None, bytearray(value), None)],
                               "topic string, partition int, offset long, key binary, value binary, "
                               "timestamp timestamp")
    r = decode_record_values(df).select("name", "age", "temp", "ct", "reason",
                                        format_epoch_ms(F.col("ct"), HOUR).alias("hour")).first()
    assert (r.name, r.age, r.temp, r.ct, r.reason, r.hour) == ("ab", 61, 38, 1596599266000, None,
                                                             "2020080503")


def test_record_key_and_routing(spark):
    df = spark.createDataFrame([("ab", 1596599266000)], "name string, ct long")
    key = df.select(record_key(F.col("name"), F.col("ct")).alias("k")).first().k
    assert key == "52bde22a88256ad83491741681f2d4b6"
    k = spark.createDataFrame([(key,)], "k string")
    # The route hashes the MD5 hex of the key bytes.
    assert k.select(java_string_hash(F.md5(F.col("k")))).first()[0] == 211382085
    routed = k.select(route_partition(F.col("k").cast("binary"), F.lit(False), 3),
                      route_partition(F.col("k").cast("binary"), F.lit(False), 8),
                      route_partition(F.col("k").cast("binary"), F.lit(True), 8)).first()
    assert tuple(routed) == (0, 5, 7)


def test_java_abs_mod_of_min_int(spark):
    from feedlens.functions.hashing import java_abs_mod
    df = spark.createDataFrame([(-2147483648,), (-7,)], "h int")
    assert [r[0] for r in df.select(java_abs_mod(F.col("h"), 3)).collect()] == [-2, 1]


def test_connect_fills_defaults(spark):
    left = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int")
    right = spark.createDataFrame([("a", "001"), ("b", "001")], "k string, s string")
    out = rows(connect(left, right, "k", "n", "s"))
    assert out == [("a", -1, "001"), ("a", 1, "nothing"), ("b", -1, "001"), ("b", 1, "nothing")]


def test_department_lookup_latest_row_wins(spark):
    deps = spark.createDataFrame([(1, "d1", "x"), (2, "d1", "y")], "seq long, dep string, remark string")
    staff = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, None)], "seq long, dep string")
    latest = L.latest_per_key(deps, "dep", ["remark"], "seq")
    out = rows(L.lookup(staff, latest, "dep", "remark", "unknown"), "seq", "remark")
    assert out == [(1, "y"), (2, "unknown"), (3, "unknown")]


def test_range_rules_highest_id_wins(spark):
    rules = spark.createDataFrame([("1", 35, 38, "01"), ("2", 37, 40, "02"), ("3", 50, 45, "09")],
                                  "id string, min_temp int, max_temp int, classify string")
    temps = spark.createDataFrame([(t,) for t in (34, 35, 37, 40, 47)], "temp int")
    out = rows(L.classify_by_range(temps, rules), "temp", "classify")
    assert out == [(34, None), (35, "01"), (37, "02"), (40, None), (47, None)]


def test_range_rules_compare_ids_as_integers(spark):
    rules = spark.createDataFrame([("9", 0, 10, "low"), ("10", 5, 10, "high")],
                                  "id string, min_temp int, max_temp int, classify string")
    temps = spark.createDataFrame([(3,), (7,)], "temp int")
    assert rows(L.classify_by_range(temps, rules), "temp", "classify") == [(3, "low"), (7, "high")]


def test_traffic_by_band(spark):
    df = spark.createDataFrame([("a", 20, 36), ("a", 20, 38), ("b", 70, 37)],
                               "name string, age int, temp int")
    assert rows(A.traffic_by_band(df)) == [("01", 2, 1, 38), ("02", 1, 1, 37)]


def test_tumbling_window_bounds(spark):
    df = spark.createDataFrame([(0, 5), (9_000, 7), (10_000, 3)], "ct long, salary long")
    out = rows(W.tumbling(df, [], 10_000, [F.max("salary").alias("m"), F.count("*").alias("n")]),
               "begin", "end", "m", "n")
    assert out == [(0, 10_000, 7, 2), (10_000, 20_000, 3, 1)]


def test_allowed_lateness_keeps_and_drops(spark):
    df = spark.createDataFrame([(1, 1_000), (2, 12_000), (3, 3_000), (4, 16_000), (5, 4_000)],
                               "offset long, ct long")
    marked = W.watermark_before(df, ["offset"], blocks=2)
    kept = W.drop_too_late(marked, 10_000, 5_000)
    assert sorted(r.ct for r in kept.collect()) == [1_000, 3_000, 12_000, 16_000]
    out = rows(W.tumbling(kept, [], 10_000, [F.count("*").alias("n")]), "begin", "n")
    assert out == [(0, 2), (10_000, 2)]


def test_sliding_windows_one_instant(spark):
    df = spark.createDataFrame([("c", 36, 600_000), ("c", 37, 600_000)], "k string, temp int, ct long")
    out = W.sliding_count_max_mean(df, ["k"], 600_000, 60_000).collect()
    assert len(out) == 10
    assert {(r["count"], r.max_temp, r.avg_temp) for r in out} == {(2, 37, 36)}


def test_truncated_mean_of_negative_values(spark):
    df = spark.createDataFrame([("c", -3, 0), ("c", -4, 0)], "k string, temp int, ct long")
    out = W.sliding_count_max_mean(df, ["k"], 60_000, 60_000).first()
    assert (out.max_temp, out.avg_temp) == (-3, -3)


def test_count_window_tail_waits(spark):
    df = spark.createDataFrame([(i, "k", i * 10) for i in range(7)], "seq long, c string, ct long")
    out = W.count_windows(df, ["c"], ["seq"], 3, blocks=3).orderBy("window_no").collect()
    assert [(r.window_no, r["count"], r.first_ct, r.last_ct) for r in out] == [(1, 3, 0, 20), (2, 3, 30, 50)]


def test_sessions_merge_exact_gap(spark):
    df = spark.createDataFrame([("x", 0, 1), ("x", 5_000, 1), ("x", 11_000, 1)], "k string, ct long, v long")
    out = rows(W.sessions(df, ["k"], 5_000, "v"), "session_start", "session_end", "v_sum", "rows")
    assert out == [(0, 10_000, 2, 2), (11_000, 16_000, 1, 1)]


def test_early_results_ticks(spark):
    df = spark.createDataFrame([(1, 1_000, 36), (1, 5_000, 39), (1, 13_000, 37)], "a int, ct long, temp int")
    out = W.early_results(df, ["a"], 3_600_000, 10_000, 2_000).orderBy("emit_at").collect()
    early = [(r.emit_at, r.max_temp) for r in out if not r.is_final]
    assert early[:3] == [(2_000, 36), (12_000, 39), (22_000, 39)]
    assert early[-1][0] == 3_592_000
    final = [(r.emit_at, r.max_temp) for r in out if r.is_final]
    assert final == [(3_600_000, 39)]


def test_count_triggered_every_n(spark):
    df = spark.createDataFrame([(i, "c", 1_000 + i, 30 + i) for i in range(5)],
                               "seq long, k string, ct long, temp int")
    out = W.count_triggered(df, ["k"], 600_000, ["seq"], 2, blocks=2).orderBy("count").collect()
    assert [(r["count"], r.max_temp) for r in out] == [(2, 31), (4, 33)]


def test_match_consecutive_overlaps(spark):
    df = spark.createDataFrame([(1_000, "a"), (2_000, "b"), (3_000, "c"), (4_000, "x")],
                               "ct long, name string").withColumn("id", F.col("ct"))
    out = P.match_consecutive(df, ["ct", "id"], F.substring("name", 1, 1).isin("a", "b", "c"), 2,
                              180_000, blocks=2)
    got = sorted((r.start_id, r.n_a, r.b_ct) for r in out.collect())
    assert got == [(1_000, 2, 3_000), (1_000, 3, 4_000), (2_000, 2, 4_000)]


def test_match_repeated_with_normal_row_between(spark):
    temps = [38, 38, 36, 38, 38, 38, 38]
    df = spark.createDataFrame([("v", i * 1_000, t, i) for i, t in enumerate(temps)],
                               "name string, ct long, temp int, id long")
    out = P.match_repeated(df, "name", ["ct", "id"], F.col("temp") >= 37, 5, 600_000, blocks=2)
    got = sorted((r.start_id, r.n_rows) for r in out.collect())
    assert got == [(0, 5), (0, 6), (1, 5)]


def test_matches_are_not_shuffled(spark):
    """A crowded stretch has far more matches than rows, so nothing may be joined to them."""
    df = spark.range(60).selectExpr("'a' AS name", "id * 1000 AS ct", "38 AS temp", "id")
    repeated = P.match_repeated(df, "name", ["ct", "id"], F.col("temp") >= 37, 5, 600_000)
    consecutive = P.match_consecutive(df, ["ct", "id"], F.col("name") == "a", 2, 180_000)
    for found, matches in ((repeated, 56 * 57 // 2), (consecutive, 58 * 59 // 2)):
        assert found.count() == matches
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_episode_trace_and_report(spark):
    data = [(1, 220), (2, 230), (3, 210), (4, 240), (5, 220), (6, 250)]
    df = spark.createDataFrame([(i, "d", dt, r) for i, (dt, r) in enumerate(data)],
                               "seq long, device_id string, dt int, reading int")
    trace = P.episode_trace(df, blocks=2).orderBy("seq").collect()
    assert [r["count"] for r in trace] == [0, 1, 1, 2, 2, 1]
    assert [r.stop_dt for r in trace] == [None, None, None, None, 4, None]
    episodes = P.closed_episodes(P.episode_trace(df, blocks=2)).collect()
    assert [(e.start_dt, e.stop_dt, e.duration) for e in episodes] == [(2, 4, 2)]


def test_running_distinct_with_markers(spark):
    names = ["a", "b", "a", "c", "b", "d"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "seq long, name string")
    out = first_occurrence_count(df, [], ["name"], ["seq"], name="uv", blocks=3)
    assert [r.uv for r in out.orderBy("seq").collect()] == [1, 2, 2, 3, 3, 4]


def test_observed_counts(spark):
    df = spark.range(10)
    observed, obs = A.observe_counts(df, "counts", rows=F.count(F.lit(1)), even=F.count_if(F.col("id") % 2 == 0))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"rows": 10, "even": 5}


def test_string_predicates_and_integer_math(spark):
    from feedlens.functions.numbers import div_toward_zero, floor_mod, rem_toward_zero
    from feedlens.functions.text import differs, matches, non_empty
    df = spark.createDataFrame([("a", -7, 2), ("abc", 7, -2), (None, -1, 4), ("", 5, 0)],
                               "s string, a long, b long")
    out = df.select(matches(F.col("s"), "[a-c]").alias("m"), non_empty(F.col("s")).alias("ne"),
                    differs(F.col("s"), F.lit("a")).alias("d"),
                    div_toward_zero(F.col("a"), F.col("b")).alias("q"),
                    rem_toward_zero(F.col("a"), F.col("b")).alias("r"),
                    floor_mod(F.col("a"), F.col("b")).alias("p")).collect()
    assert [tuple(r) for r in out] == [
        (True, True, False, -3, -1, 1), (False, True, True, -3, 1, 1),
        (None, False, True, 0, -1, 3), (False, False, True, None, None, None)]


def test_time_text_ignores_session_time_zone(spark):
    from feedlens.functions.time import MINUTE, SECOND, parse_compact_utc
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1596599266000, "20200805034746")], "ct long, t string")
        r = df.select(format_epoch_ms(F.col("ct"), HOUR), format_epoch_ms(F.col("ct"), MINUTE),
                      format_epoch_ms(F.col("ct"), SECOND), parse_compact_utc(F.col("t"))).first()
        assert tuple(r) == ("2020080503", "202008050347", "20200805034746", 1596599266000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_lines_batch_and_stream(spark, scratch_dir):
    import os
    from feedlens.sources.files import read_lines, stream_lines
    folder = os.path.join(scratch_dir, "text-in")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("u1,dev-1\n\n  u2 , dev-2\n")
    lines = sorted(r.line for r in read_lines(spark, folder).collect())
    assert lines == ["", "  u2 , dev-2", "u1,dev-1"]
    out = os.path.join(scratch_dir, "text-out")
    q = (stream_lines(spark, folder).writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(scratch_dir, "text-ck"))
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == lines


def test_time_text_year_limits(spark):
    from feedlens.functions.time import SECOND
    df = spark.createDataFrame([(253402300799999,), (253402300800000,), (-30610224000000,),
                                (-30610224000001,), (-1,)], "ct long")
    out = [r[0] for r in df.select(format_epoch_ms(F.col("ct"), SECOND)).collect()]
    assert out == ["99991231235959", None, "10000101000000", None, "19691231235959"]
