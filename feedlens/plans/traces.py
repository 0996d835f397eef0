"""Running reports over readings in arrival order, documents and patterns.

Arrival order is ``(timestamp, topic, partition, offset)``; event order is
``(ct, topic, partition, offset)``. Running values come from the block-based
running aggregates, so a dominant visitor name or a keyless running count
never collapses into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.functions.hashing import record_key, route_partition
from feedlens.operators.routing import ABNORMAL_TEMP, age_band, event_hour
from feedlens.operators.running import MARKER, Running, first_occurrence_count, running
from feedlens.operators.windows import HOUR_MS, early_results as _early, tumbling, watermark_before
from feedlens.operators import patterns as P
from feedlens.plans.common import ARRIVAL, EVENT, READINGS_SQL, arrival_bounds, readings

ID = ["topic", "partition", "offset"]


def running_min_max_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per name, running minimum age, maximum age and count in arrival order."""
    r = readings(spark, tables)
    out = running(r, ["name"], ARRIVAL, [Running("min_age", "min", F.col("age")),
                                         Running("max_age", "max", F.col("age")),
                                         Running("count", "count", F.lit(True))],
                  bounds=arrival_bounds(spark, tables))
    return out.select(*ID, "name", "min_age", "max_age", "count")


RUNNING_MIN_MAX_COUNT_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", name, min(age) OVER w AS min_age, max(age) OVER w AS max_age,
       count(*) OVER w AS count
FROM readings
WINDOW w AS (PARTITION BY name ORDER BY "timestamp", topic, "partition", "offset" ROWS UNBOUNDED PRECEDING)
"""


def running_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Running exact number of distinct visitor names in arrival order."""
    r = readings(spark, tables).select(*ARRIVAL, "name")
    out = first_occurrence_count(r, [], ["name"], ARRIVAL, name="uv",
                                 bounds=arrival_bounds(spark, tables))
    return out.select(*ID, "name", "uv")


RUNNING_DISTINCT_SQL = READINGS_SQL + """
, f AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY name ORDER BY "timestamp", topic, "partition", "offset") = 1
            THEN 1 ELSE 0 END AS first_seen FROM readings)
SELECT topic, "partition", "offset", name,
       sum(first_seen) OVER (ORDER BY "timestamp", topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS uv
FROM f
"""


def abnormal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One document per event hour and running abnormal count, in arrival order."""
    r = readings(spark, tables).filter(F.col("temp") > ABNORMAL_TEMP)
    r = r.withColumn("hour", event_hour(F.col("ct")))
    out = running(r, ["hour"], ARRIVAL, [Running("sum", "count", F.lit(True)),
                                         Running("max_temp", "max", F.col("temp"))],
                  bounds=arrival_bounds(spark, tables))
    return out.select(F.concat("hour", F.col("sum").cast("string")).alias("doc_id"),
                      "hour", "sum", "max_temp")


ABNORMAL_DOCUMENTS_SQL = READINGS_SQL + """
, h AS (
  SELECT strftime(make_timestamp(ct * 1000), '%Y%m%d%H') AS hour, temp, "timestamp", topic, "partition", "offset"
  FROM readings WHERE temp > 37
), r AS (
  SELECT hour, count(*) OVER w AS sum, max(temp) OVER w AS max_temp FROM h
  WINDOW w AS (PARTITION BY hour ORDER BY "timestamp", topic, "partition", "offset" ROWS UNBOUNDED PRECEDING))
SELECT hour || CAST(sum AS VARCHAR) AS doc_id, hour, sum, max_temp FROM r
"""


def traffic_documents(r: DataFrame, bounds=None) -> DataFrame:
    """Running visits, distinct visitors and top temperature per age band, one
    document per reading in arrival order, id = band followed by visits."""
    banded = r.withColumn("age_range", age_band(F.col("age"))).select(
        *ARRIVAL, "age_range", "name", "temp")
    data_row = F.lit(1) - F.col(MARKER)
    out = first_occurrence_count(
        banded, ["age_range"], ["name"], ARRIVAL, name="uv",
        extra=[Running("pv", "sum", data_row.cast("bigint")),
               Running("max_temp", "max", F.col("temp"))], bounds=bounds)
    return out.select(F.concat("age_range", F.col("pv").cast("string")).alias("doc_id"),
                      "age_range", "pv", "uv", "max_temp")


def screening_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic documents of the screening job: per age band and reading in
    arrival order, running visits, distinct visitors and top temperature."""
    return traffic_documents(readings(spark, tables), arrival_bounds(spark, tables))


SCREENING_DASHBOARD_SQL = READINGS_SQL + """
, b AS (
  SELECT *, CASE WHEN age < 60 THEN '01' ELSE '02' END AS age_range FROM readings
), f AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY age_range, name ORDER BY "timestamp", topic, "partition", "offset") = 1
            THEN 1 ELSE 0 END AS first_seen FROM b
), r AS (
  SELECT age_range, count(*) OVER w AS pv, sum(first_seen) OVER w AS uv, max(temp) OVER w AS max_temp FROM f
  WINDOW w AS (PARTITION BY age_range ORDER BY "timestamp", topic, "partition", "offset" ROWS UNBOUNDED PRECEDING))
SELECT age_range || CAST(pv AS VARCHAR) AS doc_id, age_range, pv, uv, max_temp FROM r
"""


def reading_document_index(spark: SparkSession, tables: str) -> DataFrame:
    """One search document per name + event time, holding its last reading."""
    r = readings(spark, tables).withColumn(
        "doc_id", F.concat("name", F.col("ct").cast("string")))
    last = F.max_by(F.struct("name", "age", "temp", "ct"), F.struct(*ARRIVAL))
    return (r.groupBy("doc_id").agg(last.alias("_d"))
            .select("doc_id", "_d.name", "_d.age", "_d.temp", "_d.ct"))


READING_DOCUMENT_INDEX_SQL = READINGS_SQL + """
, d AS (SELECT name || CAST(ct AS VARCHAR) AS doc_id, * FROM readings)
SELECT doc_id, name, age, temp, ct FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn FROM d)
WHERE rn = 1
"""


def republish_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct readings as keyed JSON for a topic of 3 partitions; the last
    reading in arrival order wins per key."""
    r = readings(spark, tables)
    keyed = r.select(
        record_key(F.col("name"), F.col("ct")).alias("key"),
        J.encode_reading_json(F.col("name"), F.col("age"), F.col("temp"), F.col("ct")).alias("value"),
        *ARRIVAL)
    latest = (keyed.groupBy("key")
              .agg(F.max_by("value", F.struct(*ARRIVAL)).alias("value")))
    return latest.select("key", "value",
                         route_partition(F.col("key"), F.lit(False), 3).alias("partition"))


def tumbling_max(spark: SparkSession, tables: str) -> DataFrame:
    """Highest temperature per visitor age and one-hour event-time window."""
    # Copies cannot change a maximum, so they are not removed first.
    r = readings(spark, tables, extra=(), distinct=False)
    out = tumbling(r, ["age"], HOUR_MS, [F.max("temp").alias("max_temp")],
                   begin="window_start", end="window_end")
    return out.select("age", "window_start", "window_end", "max_temp")


TUMBLING_MAX_SQL = READINGS_SQL + """
SELECT age, ct - ct % 3600000 AS window_start, ct - ct % 3600000 + 3600000 AS window_end, max(temp) AS max_temp
FROM readings GROUP BY 1, 2, 3
"""


def early_results(spark: SparkSession, tables: str) -> DataFrame:
    """Per age and one-hour window: the running top temperature every 10 s
    from offset 2 s on the event-time clock, then a final result."""
    return _early(readings(spark, tables, extra=()), ["age"], HOUR_MS, 10_000, 2_000).select(
        "age", "window_start", "window_end", "emit_at", "max_temp", "is_final")


EARLY_RESULTS_SQL = READINGS_SQL + """
, w AS (
  SELECT age, ct - ct % 3600000 AS window_start, ct, temp,
         ct - ((ct - 2000) % 10000) + 10000 AS tick FROM readings
), spans AS (
  SELECT age, window_start, min(tick) AS first_tick, max(temp) AS max_temp FROM w GROUP BY 1, 2
), ticks AS (
  SELECT age, window_start, unnest(generate_series(first_tick, window_start + 3599999, 10000)) AS emit_at FROM spans
)
SELECT t.age, t.window_start, t.window_start + 3600000 AS window_end, t.emit_at,
       (SELECT max(temp) FROM w WHERE w.age = t.age AND w.window_start = t.window_start AND w.ct < t.emit_at) AS max_temp,
       false AS is_final
FROM ticks t
UNION ALL
SELECT age, window_start, window_start + 3600000, window_start + 3600000, max_temp, true FROM spans
"""


def lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How many readings arrive how many minutes behind the watermark, and how
    many would be dropped if so many minutes of lateness were allowed.

    The watermark is the largest event time among earlier arrivals.
    """
    r = watermark_before(readings(spark, tables).select(*ARRIVAL, "ct"), ARRIVAL,
                         bounds=arrival_bounds(spark, tables))
    wide = [F.col(c).cast("decimal(38,0)").alias(c) for c in ("watermark", "ct")]
    minutes = F.expr("greatest(coalesce(watermark - ct, 0), 0) + 59999").alias("late")
    counts = (r.select(*wide).select(minutes).select(F.expr("late div 60000").alias("late_minutes"))
              .groupBy("late_minutes").agg(F.count("*").alias("readings")))
    out = running(counts, [], ["late_minutes"], [Running("dropped", "sum", F.col("readings"))],
                  inclusive=False, descending=True)
    return out.select("late_minutes", "readings", F.coalesce("dropped", F.lit(0)).alias("dropped"))


LATENESS_PROFILE_SQL = READINGS_SQL + """
, w AS (
  SELECT ct, max(ct) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM readings
), m AS (
  SELECT (greatest(coalesce(watermark::HUGEINT - ct, 0), 0) + 59999) // 60000 AS late_minutes FROM w
), c AS (SELECT late_minutes, count(*) AS readings FROM m GROUP BY 1)
SELECT CAST(late_minutes AS BIGINT) AS late_minutes, readings,
       CAST(coalesce(sum(readings) OVER (ORDER BY late_minutes DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS dropped
FROM c
"""


def match_consecutive(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of two or more adjacent readings whose name starts with a, b or c,
    followed by any next reading, all within three minutes, in event order."""
    r = readings(spark, tables, extra=())
    is_a = F.substring("name", 1, 1).isin("a", "b", "c")
    return P.match_consecutive(r.select(*EVENT, "name"), EVENT, is_a, min_a=2, within_ms=180_000)


def match_repeated(spark: SparkSession, tables: str) -> DataFrame:
    """Per visitor, every run of five or more readings at 37 degrees or above
    within ten minutes; other readings may lie between."""
    r = readings(spark, tables, extra=())
    return P.match_repeated(r, "name", EVENT, F.col("temp") >= 37, min_rows=5, within_ms=600_000)


MATCH_REPEATED_SQL = READINGS_SQL + """
, h AS (
  SELECT name, topic, "partition", "offset", ct,
         row_number() OVER (PARTITION BY name ORDER BY ct, topic, "partition", "offset") AS k
  FROM readings WHERE temp >= 37
)
SELECT s.name, s.topic AS start_topic, s."partition" AS start_partition, s."offset" AS start_offset,
       CAST(e.k - s.k + 1 AS INTEGER) AS n_rows, s.ct AS first_ct, e.ct AS last_ct
FROM h s JOIN h e ON s.name = e.name AND e.k >= s.k + 4 AND e.ct - s.ct < 600000
"""

MATCH_CONSECUTIVE_SQL = READINGS_SQL + """
, o AS (
  SELECT topic, "partition", "offset", ct, CASE WHEN left(name, 1) IN ('a', 'b', 'c') THEN 1 ELSE 0 END AS a,
         row_number() OVER (ORDER BY ct, topic, "partition", "offset") AS g
  FROM readings
), o2 AS (
  SELECT *, sum(1 - a) OVER (ORDER BY g ROWS UNBOUNDED PRECEDING) AS run FROM o
)
SELECT s.topic AS start_topic, s."partition" AS start_partition, s."offset" AS start_offset,
       CAST(b.g - s.g AS INTEGER) AS n_a, s.ct AS first_ct, b.ct AS b_ct
FROM o2 s JOIN o2 b ON b.g >= s.g + 2 AND b.ct - s.ct < 180000
WHERE s.a = 1 AND (SELECT min(x.a) FROM o2 x WHERE x.g >= s.g AND x.g < b.g) = 1
"""
