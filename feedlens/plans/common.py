"""Shared inputs of the query plans: decoded readings and their SQL twin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.decode import decode_readings
from feedlens.operators.running import order_bounds
from feedlens.tables import load

# Arrival order of message records: broker time, then record identity.
ARRIVAL = ["timestamp", "topic", "partition", "offset"]

# Event order of readings: event time, then record identity.
EVENT = ["ct", "topic", "partition", "offset"]


def records(spark: SparkSession, tables: str) -> DataFrame:
    """The raw message records of the reading topics."""
    return load(spark, tables, "reading_log")


def readings(spark: SparkSession, tables: str, extra: tuple[str, ...] = ("timestamp",),
             distinct: bool = True) -> DataFrame:
    """Valid readings, one per distinct record, with arrival ``timestamp``.

    ``distinct=False`` keeps redelivered copies (see ``decode_readings``).
    """
    return decode_readings(records(spark, tables), extra, distinct)


def arrival_bounds(spark: SparkSession, tables: str) -> list[float] | None:
    """Quantile knots of arrival times over all records, read from one stored column."""
    return order_bounds(spark.read.parquet(f"{tables.rstrip('/')}/reading_log.parquet"), "timestamp")


def column_bounds(spark: SparkSession, tables: str, table: str, column: str) -> list[float] | None:
    """Quantile knots of one stored order column."""
    return order_bounds(spark.read.parquet(f"{tables.rstrip('/')}/{table}.parquet"), column)


# DuckDB reference of the decoded readings, used by the reference SQL of the
# reading queries: one row per distinct record whose value is one JSON object
# with a non-empty string name and integer age, temp and ct.
READINGS_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM reading_log
), texts AS (
  SELECT *, CASE WHEN "value" IS NOT NULL THEN try(decode("value")) END AS t FROM recs
), objs AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o FROM texts
), fields AS (
  SELECT *,
    CASE WHEN json_type(o, '$.name') = 'VARCHAR' THEN json_extract_string(o, '$.name') END AS s_name,
    CASE WHEN json_type(o, '$.age') IN ('BIGINT', 'UBIGINT')
           OR (json_type(o, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.age'), '-?[0-9]+'))
         THEN try_cast(json_extract_string(o, '$.age') AS INTEGER) END AS i_age,
    CASE WHEN json_type(o, '$.temp') IN ('BIGINT', 'UBIGINT')
           OR (json_type(o, '$.temp') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.temp'), '-?[0-9]+'))
         THEN try_cast(json_extract_string(o, '$.temp') AS INTEGER) END AS i_temp,
    CASE WHEN json_type(o, '$.ct') IN ('BIGINT', 'UBIGINT')
           OR (json_type(o, '$.ct') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.ct'), '-?[0-9]+'))
         THEN try_cast(json_extract_string(o, '$.ct') AS BIGINT) END AS i_ct
  FROM objs
), readings AS (
  SELECT topic, "partition", "offset", s_name AS name, i_age AS age, i_temp AS temp, i_ct AS ct,
         "timestamp", o
  FROM fields
  WHERE o IS NOT NULL AND length(s_name) > 0 AND i_age IS NOT NULL AND i_temp IS NOT NULL
    AND i_ct IS NOT NULL
)
"""
