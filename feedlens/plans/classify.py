"""Temperature classification by range rules, and per-class windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.decode import parse_lookup_lines
from feedlens.operators.lookups import classify_by_range, latest_per_key, lookup
from feedlens.operators.windows import (
    MINUTE_MS, count_triggered, count_windows, later, sliding_count_max_mean, tumbling, window_start,
)
from feedlens.operators.running import Running, running
from feedlens.plans.common import ARRIVAL, EVENT, READINGS_SQL, arrival_bounds, readings
from feedlens.tables import load

NORMAL_CLASS = "01"
TEN_MINUTES_MS = 10 * MINUTE_MS


def rules(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "temp_rules")


def classified(spark: SparkSession, tables: str, extra: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Readings with the class of the winning rule (null when none matches)."""
    return classify_by_range(readings(spark, tables, extra), rules(spark, tables))


def range_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's temperature class; on overlaps the highest rule id wins."""
    return classified(spark, tables, extra=()).select("topic", "partition", "offset", "temp", "classify")


# DuckDB reference of the classified readings.
CLASSIFIED_SQL = READINGS_SQL + """
, classified AS (
  SELECT r.*, (SELECT arg_max(classify, CAST(id AS HUGEINT)) FROM temp_rules t
               WHERE t.min_temp <= r.temp AND r.temp < t.max_temp) AS classify
  FROM readings r
)
"""

RANGE_CLASSIFY_SQL = CLASSIFIED_SQL + """
SELECT topic, "partition", "offset", temp, classify FROM classified
"""


def classify_and_window(spark: SparkSession, tables: str) -> DataFrame:
    """Count, top and truncated mean temperature per class over sliding
    ten-minute event-time windows starting every minute."""
    c = classified(spark, tables, extra=()).filter(F.col("classify").isNotNull())
    out = sliding_count_max_mean(c, ["classify"], TEN_MINUTES_MS, MINUTE_MS)
    return out.select("classify", "window_start", "window_end", "count", "max_temp", "avg_temp")


CLASSIFY_AND_WINDOW_SQL = CLASSIFIED_SQL + """
, w AS (
  SELECT classify, temp, ct - (ct % 60000) - k * 60000 AS window_start
  FROM classified, range(0, 10) AS r(k) WHERE classify IS NOT NULL
)
SELECT classify, window_start, window_start + 600000 AS window_end, count(*) AS count,
       max(temp) AS max_temp, CAST(trunc(sum(temp) / count(*)) AS BIGINT) AS avg_temp
FROM w GROUP BY classify, window_start
"""


def window_collect(spark: SparkSession, tables: str) -> DataFrame:
    """Per non-normal class and ten-minute window, its readings in event order."""
    c = classified(spark, tables, extra=())
    c = c.filter(F.col("classify").isNotNull() & (F.col("classify") != NORMAL_CLASS))
    person = F.struct(*[F.col(k) for k in EVENT], "name", "age", "temp", "classify")
    grouped = tumbling(c, ["classify"], TEN_MINUTES_MS,
                       [F.array_sort(F.collect_list(person)).alias("_p")])
    persons = F.transform("_p", lambda p: F.struct(
        p["name"].alias("name"), p["age"].alias("age"), p["temp"].alias("temp"),
        p["ct"].alias("ct"), p["classify"].alias("classify")))
    return grouped.select("classify", "begin", "end", persons.alias("persons"))


def window_members(spark: SparkSession, tables: str) -> DataFrame:
    """Long form of ``window_collect``: one row per reading of each non-normal
    class and ten-minute window, with its 1-based position in event order.

    Unlike a list per window, no row grows with the window's population, so
    dense windows stay within one task's memory.
    """
    c = classified(spark, tables, extra=())
    c = c.filter(F.col("classify").isNotNull() & (F.col("classify") != NORMAL_CLASS))
    c = c.withColumn("begin", window_start(F.col("ct"), TEN_MINUTES_MS))
    numbered = running(c, ["classify", "begin"], EVENT, [Running("pos", "count", F.lit(True))])
    return numbered.select("classify", "begin", later(F.col("begin"), TEN_MINUTES_MS).alias("end"),
                           "pos", "name", "age", "temp", "ct")


WINDOW_MEMBERS_SQL = CLASSIFIED_SQL + """
SELECT classify, ct - ct % 600000 AS "begin", ct - ct % 600000 + 600000 AS "end",
       row_number() OVER (PARTITION BY classify, ct - ct % 600000 ORDER BY ct, topic, "partition", "offset") AS pos,
       name, age, temp, ct
FROM classified WHERE classify IS NOT NULL AND classify <> '01'
"""


def count_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per class, one result for every ten readings in arrival order."""
    c = classified(spark, tables).filter(F.col("classify").isNotNull())
    return count_windows(c, ["classify"], ARRIVAL, 10, bounds=arrival_bounds(spark, tables)).select(
        "classify", "window_no", "count", "first_ct", "last_ct")


COUNT_WINDOW_SQL = CLASSIFIED_SQL + """
, n AS (
  SELECT classify, ct, row_number() OVER (PARTITION BY classify ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM classified WHERE classify IS NOT NULL
), g AS (
  SELECT classify, (rn - 1) // 10 + 1 AS window_no, count(*) AS count,
         arg_min(ct, rn) AS first_ct, arg_max(ct, rn) AS last_ct
  FROM n GROUP BY 1, 2)
SELECT * FROM g WHERE count = 10
"""


def count_triggered_results(spark: SparkSession, tables: str) -> DataFrame:
    """Per class and ten-minute window, the cumulative count and top temperature
    each time the window's count reaches a multiple of ten."""
    c = classified(spark, tables).filter(F.col("classify").isNotNull())
    return count_triggered(c, ["classify"], TEN_MINUTES_MS, ARRIVAL, 10,
                           bounds=arrival_bounds(spark, tables))


COUNT_TRIGGERED_RESULTS_SQL = CLASSIFIED_SQL + """
, n AS (
  SELECT classify, ct - ct % 600000 AS window_start,
    count(*) OVER w AS count, max(temp) OVER w AS max_temp
  FROM classified WHERE classify IS NOT NULL
  WINDOW w AS (PARTITION BY classify, ct - ct % 600000 ORDER BY "timestamp", topic, "partition", "offset"
               ROWS UNBOUNDED PRECEDING))
SELECT classify, window_start, window_start + 600000 AS window_end, count, max_temp FROM n WHERE count % 10 = 0
"""


def processing_time_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per class and one-minute window of arrival time: count and top temperature."""
    c = classified(spark, tables).filter(F.col("classify").isNotNull())
    c = c.withColumn("_arrival", F.unix_millis(F.col("timestamp")))
    out = tumbling(c, ["classify"], MINUTE_MS,
                   [F.count(F.lit(1)).alias("count"), F.max("temp").alias("max_temp")],
                   ct="_arrival", begin="window_start", end="window_end")
    return out.select("classify", "window_start", "window_end", "count", "max_temp")


PROCESSING_TIME_WINDOW_SQL = CLASSIFIED_SQL + """
SELECT classify, epoch_ms("timestamp") - epoch_ms("timestamp") % 60000 AS window_start,
       epoch_ms("timestamp") - epoch_ms("timestamp") % 60000 + 60000 AS window_end,
       count(*) AS count, max(temp) AS max_temp
FROM classified WHERE classify IS NOT NULL GROUP BY 1, 2, 3
"""


def person_remarks(spark: SparkSession, tables: str) -> DataFrame:
    """Person-number lookup file: one remark per number, the last line wins."""
    parsed = parse_lookup_lines(load(spark, tables, "code_notes"))
    return latest_per_key(parsed, "num", ["remark"], "line_no")


def file_lookup_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Extended readings with the remark of their person number; 'Unknown' on a miss."""
    r = readings(spark, tables, extra=("num",)).filter(F.col("topic") == "temps_ext")
    out = lookup(r, person_remarks(spark, tables), "num", "remark", "Unknown")
    return out.select("topic", "partition", "offset", "num", "name", "remark")

