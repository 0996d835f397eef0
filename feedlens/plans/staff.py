"""Employee reports: department enrichment and per-department running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import non_empty
from feedlens.operators.lookups import latest_per_key, lookup
from feedlens.operators.running import Running, running
from feedlens.plans.common import column_bounds
from feedlens.tables import load


def employee_department_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Each employee with the remark of the latest row of their department;
    'unknown' when the department is missing or unknown."""
    staff = load(spark, tables, "staff")
    departments = latest_per_key(load(spark, tables, "dept_notes"), "dep", ["remark"], "seq")
    return lookup(staff, departments, "dep", "remark", "unknown").select(
        "seq", "dep", "name", "age", "remark")


EMPLOYEE_DEPARTMENT_ENRICH_SQL = """
WITH d AS (SELECT dep, arg_max(remark, seq) AS remark FROM dept_notes GROUP BY dep)
SELECT s.seq, s.dep, s.name, s.age, coalesce(d.remark, 'unknown') AS remark
FROM staff s LEFT JOIN d ON s.dep = d.dep
"""


def running_count_if(spark: SparkSession, tables: str) -> DataFrame:
    """Per department, in arrival order, the running count of rows with a
    non-empty name; rows with an empty name repeat the unchanged count."""
    staff = load(spark, tables, "staff").select("seq", "dep", "name")
    out = running(staff, ["dep"], ["seq"], [Running("pv", "count", non_empty(F.col("name")))],
                  bounds=column_bounds(spark, tables, "staff", "seq"))
    return out.select("seq", "dep", "pv")


RUNNING_COUNT_IF_SQL = """
SELECT seq, dep, sum(CASE WHEN length(name) > 0 THEN 1 ELSE 0 END)
         OVER (PARTITION BY dep ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pv
FROM staff
"""
