"""Device monitoring: reading lines, abnormal episodes and the owner report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.decode import (
    decode_device_lines as _decode, parse_owner_lines, rejected_lines, valid_devices,
)
from feedlens.operators.lookups import latest_per_key, owner_of
from feedlens.operators.patterns import closed_episodes, episode_trace as _trace
from feedlens.plans.common import column_bounds
from feedlens.sources.files import numbered_lines
from feedlens.tables import load


def devices(spark: SparkSession, tables: str) -> DataFrame:
    return valid_devices(load(spark, tables, "device_feed"))


def decode_device_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid device lines: seq, device id, reading number and reading
    (an empty reading is the 220 baseline)."""
    return devices(spark, tables)


def device_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of device lines that cannot be parsed."""
    return rejected_lines(_decode(load(spark, tables, "device_feed")), "seq")


DEVICES_SQL = """
WITH parts AS (
  SELECT seq, string_split(line, ',') AS f FROM device_feed
), fields AS (
  SELECT seq,
    trim(f[1], ' \t\n\r' || chr(11) || chr(12)) AS d,
    trim(f[2], ' \t\n\r' || chr(11) || chr(12)) AS t,
    trim(f[3], ' \t\n\r' || chr(11) || chr(12)) AS r
  FROM parts WHERE len(f) = 3
), devices AS (
  SELECT seq, d AS device_id,
    CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS INTEGER) END AS dt,
    CASE WHEN r = '' THEN 220 WHEN regexp_full_match(r, '-?[0-9]+') THEN try_cast(r AS INTEGER) END AS reading
  FROM fields WHERE length(d) > 0
)
"""

DECODE_DEVICE_LINES_SQL = DEVICES_SQL + """
SELECT seq, device_id, dt, reading FROM devices WHERE dt IS NOT NULL AND reading IS NOT NULL
"""


def episode_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Per device, the abnormal-episode state after each reading."""
    seq_bounds = column_bounds(spark, tables, "device_feed", "seq")
    return _trace(devices(spark, tables), bounds=seq_bounds).select(
        "seq", "device_id", "dt", "reading", "count", "start_dt", "stop_dt")


def owners(spark: SparkSession, tables: str) -> DataFrame:
    """Owner per device; a later line reassigns a device."""
    parsed = parse_owner_lines(load(spark, tables, "device_owners"))
    return latest_per_key(parsed, "device_id", ["uid"], "line_no")


def device_anomaly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each closed abnormal episode per device, with the device's owner."""
    seq_bounds = column_bounds(spark, tables, "device_feed", "seq")
    return _report(_trace(devices(spark, tables), bounds=seq_bounds), owners(spark, tables))


def device_report_from_files(spark: SparkSession, feed: str, owner_list: str) -> DataFrame:
    """The anomaly report from two text files: device readings in the order of
    their lines, and the owner list."""
    trace = _trace(valid_devices(numbered_lines(spark, feed)))
    owner_lines = parse_owner_lines(numbered_lines(spark, owner_list, "line_no"))
    return _report(trace, latest_per_key(owner_lines, "device_id", ["uid"], "line_no"))


def _report(trace: DataFrame, owner: DataFrame) -> DataFrame:
    return owner_of(closed_episodes(trace), owner).select(
        "uid", "device_id", "start_dt", "stop_dt", "duration", "close_seq")


def device_fleet_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every owned or reporting device: owner, readings, readings lost in between,
    closed abnormal episodes and the episode still open, if any.

    Lost readings are the numbers between the device's smallest and largest that
    no reading carries.
    """
    seq_bounds = column_bounds(spark, tables, "device_feed", "seq")
    return _fleet(_trace(devices(spark, tables), bounds=seq_bounds), owners(spark, tables))


def fleet_report_from_files(spark: SparkSession, feed: str, owner_list: str, rejects: str) -> DataFrame:
    """The fleet report from two text files, device readings and the owner list. Device
    lines that don't parse are written to ``rejects`` with their number and the reason."""
    decoded = _decode(numbered_lines(spark, feed))
    rejected_lines(decoded, "seq").write.mode("overwrite").parquet(rejects)
    owner_lines = parse_owner_lines(numbered_lines(spark, owner_list, "line_no"))
    rows = decoded.filter("reason IS NULL").select("seq", "device_id", "dt", "reading")
    return _fleet(_trace(rows), latest_per_key(owner_lines, "device_id", ["uid"], "line_no"))


def _fleet(trace: DataFrame, owner: DataFrame) -> DataFrame:
    closed = F.col("stop_dt").isNotNull()
    fleet = trace.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        (F.max("dt").cast("bigint") - F.min("dt") + 1 - F.count_distinct("dt")).alias("missing_readings"),
        F.count_if(closed).alias("closed_episodes"),
        F.max(F.when(closed, F.col("count"))).alias("longest_episode"),
        F.max_by(F.when(~closed, F.struct("count", "start_dt")), "seq").alias("open"))
    joined = fleet.join(owner, "device_id", "full")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "missing_readings", "closed_episodes")]
    return joined.select("device_id", "uid", *zero,
                         F.coalesce("longest_episode", F.lit(0)).cast("int").alias("longest_episode"),
                         F.coalesce("open.count", F.lit(0)).cast("int").alias("open_count"),
                         F.when(F.col("open.count") > 0, F.col("open.start_dt")).alias("open_start_dt"))
