"""Wage feed reports: parsing, running totals, watermarks and wage windows.

The feed is text lines ``country,name,yyyyMMddHHmmss,salary`` in arrival
order (``offset``). Event time ``ct`` is epoch ms in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.decode import decode_wage_lines as _decode, rejected_lines, valid_wages
from feedlens.operators.running import Running, running
from feedlens.operators.windows import (
    SECOND_MS, drop_too_late, sessions, tumbling, watermark_before,
)
from feedlens.plans.common import column_bounds
from feedlens.tables import load

WINDOW_MS = 10 * SECOND_MS
ALLOWED_LATENESS_MS = 5 * SECOND_MS
SESSION_GAP_MS = 60 * SECOND_MS


def wages(spark: SparkSession, tables: str) -> DataFrame:
    return valid_wages(load(spark, tables, "wage_feed"))


def decode_wage_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid wage lines as offset, country, name, event time and salary."""
    return wages(spark, tables)


def wage_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of wage lines that cannot be parsed, with the reason."""
    return rejected_lines(_decode(load(spark, tables, "wage_feed"), keep=("line",)), "offset")


# DuckDB reference of the valid wage lines.
WAGES_SQL = """
WITH parts AS (
  SELECT "offset", string_split(line, ',') AS f FROM wage_feed
), fields AS (
  SELECT "offset",
    trim(f[1], ' \t\n\r' || chr(11) || chr(12)) AS country,
    trim(f[2], ' \t\n\r' || chr(11) || chr(12)) AS name,
    trim(f[3], ' \t\n\r' || chr(11) || chr(12)) AS t,
    trim(f[4], ' \t\n\r' || chr(11) || chr(12)) AS s
  FROM parts WHERE len(f) = 4
), typed AS (
  SELECT "offset", country, name,
    CASE WHEN regexp_full_match(t, '[0-9]{14}') AND strftime(try_strptime(t, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = t
         THEN epoch_ms(try_strptime(t, '%Y%m%d%H%M%S')) END AS ct,
    CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN try_cast(s AS BIGINT) END AS salary
  FROM fields
), wages AS (
  SELECT * FROM typed WHERE length(country) > 0 AND length(name) > 0 AND ct IS NOT NULL AND salary IS NOT NULL
)
"""

DECODE_WAGE_LINES_SQL = WAGES_SQL + """
SELECT "offset", country, name, ct, salary FROM wages
"""


def running_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Running salary total per country, one row per wage line in arrival order."""
    w = wages(spark, tables).select("offset", "country", "salary")
    return running(w, ["country"], ["offset"], [Running("running_salary", "sum", F.col("salary"))],
                   bounds=column_bounds(spark, tables, "wage_feed", "offset"))


RUNNING_SUM_SQL = WAGES_SQL + """
SELECT "offset", country, salary,
       sum(salary) OVER (PARTITION BY country ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS running_salary
FROM wages
"""


def event_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-lateness watermark before each wage line and whether it is late."""
    w = wages(spark, tables).select("offset", "ct")
    marked = watermark_before(w, ["offset"], bounds=column_bounds(spark, tables, "wage_feed", "offset"))
    return marked.withColumn("is_late", F.coalesce(F.col("ct") <= F.col("watermark"), F.lit(False)))


EVENT_WATERMARK_SQL = WAGES_SQL + """
SELECT "offset", ct, wm AS watermark, coalesce(ct <= wm, false) AS is_late FROM (
  SELECT "offset", ct, max(ct) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM wages)
"""


def _window_report(rows: DataFrame) -> DataFrame:
    out = tumbling(rows, ["country"], WINDOW_MS,
                   [F.max("salary").alias("max_salary"), F.count(F.lit(1)).alias("total_count")])
    return out.select("country", "max_salary", "total_count", "begin", "end")


def tumbling_max_count(spark: SparkSession, tables: str) -> DataFrame:
    """Top salary and row count per country and ten-second window, however late."""
    return _window_report(wages(spark, tables))


TUMBLING_MAX_COUNT_SQL = WAGES_SQL + """
SELECT country, max(salary) AS max_salary, count(*) AS total_count,
       ct - (ct % 10000 + 10000) % 10000 AS "begin", ct - (ct % 10000 + 10000) % 10000 + 10000 AS "end"
FROM wages GROUP BY country, 4, 5
"""


def _late_filtered(spark: SparkSession, tables: str, lateness_ms: int) -> DataFrame:
    marked = watermark_before(wages(spark, tables), ["offset"],
                              bounds=column_bounds(spark, tables, "wage_feed", "offset"))
    return drop_too_late(marked, WINDOW_MS, lateness_ms)


def tumbling_allowed_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Ten-second wage windows accepting rows up to five seconds behind the
    watermark; later rows are dropped. Final result per window."""
    return _window_report(_late_filtered(spark, tables, ALLOWED_LATENESS_MS))


LATE_SQL = WAGES_SQL + """
, marked AS (
  SELECT *, max(ct) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         ct - (ct % 10000 + 10000) % 10000 AS b
  FROM wages)
SELECT country, max(salary) AS max_salary, count(*) AS total_count, b AS "begin", b + 10000 AS "end"
FROM marked WHERE wm IS NULL OR b + 10000 - 1 + {lateness} > wm
GROUP BY country, b
"""

TUMBLING_ALLOWED_LATENESS_SQL = LATE_SQL.replace("{lateness}", str(ALLOWED_LATENESS_MS))


def wage_window_report(spark: SparkSession, tables: str) -> DataFrame:
    """Wage job result: top salary and count per country and ten-second window
    under a zero-lateness watermark; rows behind a closed window are dropped."""
    return _window_report(_late_filtered(spark, tables, 0))


WAGE_WINDOW_REPORT_SQL = LATE_SQL.replace("{lateness}", "0")


def session_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Salary sums per country over event-time sessions split by gaps over 60 s."""
    return sessions(wages(spark, tables), ["country"], SESSION_GAP_MS, "salary")


SESSION_SUM_SQL = WAGES_SQL + """
, g AS (
  SELECT *, CASE WHEN ct - lag(ct) OVER (PARTITION BY country ORDER BY ct, "offset") <= 60000 THEN 0 ELSE 1 END AS st
  FROM wages
), s AS (
  SELECT *, sum(st) OVER (PARTITION BY country ORDER BY ct, "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT country, min(ct) AS session_start, max(ct) + 60000 AS session_end, sum(salary) AS salary_sum,
       count(*) AS "rows"
FROM s GROUP BY country, sid
"""
