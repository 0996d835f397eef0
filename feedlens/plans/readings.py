"""Reports over the reading topics: decoding, widening, traffic and indexes.

Each public function takes a session and the folder holding the stored
tables and returns a DataFrame; ``*_SQL`` constants state the same result in
DuckDB SQL over the stored tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.functions.hashing import digest, record_key, route_partition
from feedlens.functions.time import DAY, HOUR, MINUTE, SECOND, format_epoch_ms
from feedlens.operators import aggregates as A
from feedlens.operators.decode import (
    RECORD_ID, decode_record_values, decode_rejects as _rejects, distinct_records,
)
from feedlens.operators.routing import tag_outputs, widen, write_tagged
from feedlens.plans.common import READINGS_SQL, readings, records

READING_COLUMNS = ["topic", "partition", "offset", "name", "age", "temp", "ct"]


def decode_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings with their record position; undecodable records are
    left to ``decode_rejects``."""
    return readings(spark, tables, extra=()).select(*READING_COLUMNS)


DECODE_READINGS_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", name, age, temp, ct FROM readings
"""


def decode_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of undecodable records with the first reason they fail."""
    return _rejects(records(spark, tables))


def widen_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with their age band and event hour text."""
    return widen(readings(spark, tables, extra=()).select(*READING_COLUMNS))


WIDEN_READINGS_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", name, age, temp, ct,
       CASE WHEN age < 60 THEN '01' ELSE '02' END AS age_range,
       strftime(make_timestamp(ct * 1000), '%Y%m%d%H') AS format_ct
FROM readings
"""


def traffic_by_age_band(spark: SparkSession, tables: str) -> DataFrame:
    """Visits, distinct visitors and highest temperature per age band."""
    return A.traffic_by_band(readings(spark, tables, extra=()))


TRAFFIC_BY_AGE_BAND_SQL = READINGS_SQL + """
SELECT CASE WHEN age < 60 THEN '01' ELSE '02' END AS age_range,
       count(*) AS pv, count(DISTINCT name) AS uv, max(temp) AS max_temp
FROM readings GROUP BY 1
"""


def band_hour_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard per age band and event hour."""
    return A.band_hour_traffic(readings(spark, tables, extra=()))


BAND_HOUR_TRAFFIC_SQL = READINGS_SQL + """
SELECT CASE WHEN age < 60 THEN '01' ELSE '02' END AS age_range,
       strftime(make_timestamp(ct * 1000), '%Y%m%d%H') AS hour,
       count(*) AS pv, count(DISTINCT name) AS uv, count(*) FILTER (WHERE temp > 37) AS abnormal,
       max(temp) AS max_temp
FROM readings GROUP BY 1, 2
"""


def abnormal_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Count and highest temperature of abnormal readings per event hour."""
    return A.abnormal_by_hour(readings(spark, tables, extra=()))


ABNORMAL_BY_HOUR_SQL = READINGS_SQL + """
SELECT strftime(make_timestamp(ct * 1000), '%Y%m%d%H') AS hour, count(*) AS sum, max(temp) AS max_temp
FROM readings WHERE temp > 37 GROUP BY 1
"""


def approx_visitors_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Exact visits and estimated distinct visitors per event hour."""
    return A.approx_visitors_by_hour(readings(spark, tables, extra=()))


def visitor_age_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Final minimum age, maximum age and reading count per visitor name."""
    return A.profile_by_name(readings(spark, tables, extra=()))


VISITOR_AGE_PROFILE_SQL = READINGS_SQL + """
SELECT name, min(age) AS min_age, max(age) AS max_age, count(*) AS count FROM readings GROUP BY name
"""


def visitor_registry(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct visitor names."""
    # Copies cannot add a name, so they are not removed first.
    return A.distinct_members(readings(spark, tables, extra=(), distinct=False), "name")


VISITOR_REGISTRY_SQL = READINGS_SQL + """
SELECT DISTINCT name FROM readings
"""


def latest_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Last offset read per topic partition, over every record."""
    return A.latest_offsets(records(spark, tables))


LATEST_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS "offset" FROM reading_log GROUP BY 1, 2
"""


def side_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Readings routed to ``main``, ``old`` and ``abnormal`` tags (overlapping)."""
    tagged = tag_outputs(readings(spark, tables, extra=()))
    return tagged.select("topic", "partition", "offset", "tag", "name", "age", "temp", "ct")


SIDE_OUTPUTS_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", 'main' AS tag, name, age, temp, ct FROM readings
UNION ALL
SELECT topic, "partition", "offset", 'old' AS tag, name, age, temp, ct FROM readings WHERE age >= 60
UNION ALL
SELECT topic, "partition", "offset", 'abnormal' AS tag, name, age, temp, ct FROM readings WHERE temp > 37
"""


def encode_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading as compact JSON text, long ct as a string, HTML-safe."""
    r = readings(spark, tables, extra=())
    return r.select(*RECORD_ID, J.encode_reading_json(F.col("name"), F.col("age"), F.col("temp"),
                                                      F.col("ct")).alias("json"))


def json_to_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's JSON value as a map of top-level fields to text."""
    recs = records(spark, tables).select(*RECORD_ID, "value")
    return distinct_records(recs).select(
        *RECORD_ID, J.json_to_map(J.utf8_text(F.col("value"))).alias("fields"))


def format_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's event time as day, hour, minute and second text (UTC)."""
    r = readings(spark, tables, extra=())
    ct = F.col("ct")
    return r.select(*RECORD_ID, "ct",
                    format_epoch_ms(ct, DAY).alias("day"), format_epoch_ms(ct, HOUR).alias("hour"),
                    format_epoch_ms(ct, MINUTE).alias("minute"),
                    format_epoch_ms(ct, SECOND).alias("second"))


FORMAT_TIME_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", ct,
  CASE WHEN ct BETWEEN -30610224000000 AND 253402300799999 THEN strftime(make_timestamp(ct * 1000), '%Y%m%d') END AS day,
  CASE WHEN ct BETWEEN -30610224000000 AND 253402300799999 THEN strftime(make_timestamp(ct * 1000), '%Y%m%d%H') END AS hour,
  CASE WHEN ct BETWEEN -30610224000000 AND 253402300799999 THEN strftime(make_timestamp(ct * 1000), '%Y%m%d%H%M') END AS minute,
  CASE WHEN ct BETWEEN -30610224000000 AND 253402300799999 THEN strftime(make_timestamp(ct * 1000), '%Y%m%d%H%M%S') END AS second
FROM readings
"""


def record_key_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's message key: MD5 hex of name followed by ct."""
    r = readings(spark, tables, extra=())
    return r.select(*RECORD_ID, record_key(F.col("name"), F.col("ct")).alias("record_key"))


RECORD_KEY_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", md5(name || CAST(ct AS VARCHAR)) AS record_key FROM readings
"""


def digest_column(spark: SparkSession, tables: str) -> DataFrame:
    """Raw MD5, SHA-1 and SHA-256 digests of each record's value bytes."""
    recs = distinct_records(records(spark, tables).select(*RECORD_ID, "value"))
    v = F.col("value")
    return recs.select(*RECORD_ID, digest(v, "md5").alias("md5"), digest(v, "sha1").alias("sha1"),
                       digest(v, "sha256").alias("sha256"))


def scan_kafka(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct record of both topics from the earliest offset, key and
    value as UTF-8 text, nothing parsed or dropped."""
    recs = distinct_records(records(spark, tables))
    return recs.select(*RECORD_ID, F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "timestamp")


def route_by_key_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Target partition of each record among 3 and among 8, from a Java
    string hash of the MD5 hex of its key; null values go last."""
    recs = distinct_records(records(spark, tables).select(*RECORD_ID, "key", "value"))
    key = F.coalesce(F.col("key"), F.lit(b"").cast("binary"))
    null_value = F.col("value").isNull()
    return recs.select(*RECORD_ID, route_partition(key, null_value, 3).alias("p3"),
                       route_partition(key, null_value, 8).alias("p8"))


def write_side_outputs(spark: SparkSession, tables: str, path: str) -> None:
    """Write the main and the tagged readings to folders of their own below ``path``."""
    write_tagged(side_outputs(spark, tables), path, mode="error")


def union_all(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of the plain and extended topics merged, duplicates kept."""
    # Both topics lie in one log, so one pass over it is the union.
    r = readings(spark, tables, extra=())
    return r.filter(F.col("topic").isin("temps", "temps_ext")).select("name", "age", "temp", "ct")


UNION_ALL_SQL = READINGS_SQL + """
SELECT name, age, temp, ct FROM readings WHERE topic = 'temps'
UNION ALL
SELECT name, age, temp, ct FROM readings WHERE topic = 'temps_ext'
"""


def connect_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Plain readings as (name, temp, 'nothing') and extended ones as
    (name, -1, langage), merged without matching."""
    # Both topics lie in one log, so each record takes its side's shape in one pass.
    r = readings(spark, tables, extra=("langage",)).filter(F.col("topic").isin("temps", "temps_ext"))
    plain = F.col("topic") == "temps"
    return r.select("name", F.when(plain, F.col("temp")).otherwise(-1).alias("n"),
                    F.when(plain, "nothing").otherwise(F.col("langage")).alias("s"))


def observed_count(spark: SparkSession, tables: str) -> DataFrame:
    """Records, valid readings and rejects, counted in one pass.

    The same counts are published as the observed metrics ``observed_count``,
    which query listeners get when the job ends.
    """
    recs = records(spark, tables)
    decoded = distinct_records(decode_record_values(recs).select(*RECORD_ID, "reason"))
    counters = {"records": F.count(F.lit(1)), "valid": F.count_if(F.col("reason").isNull()),
                "rejected": F.count_if(F.col("reason").isNotNull())}
    counted = decoded.observe("observed_count", *[c.alias(k) for k, c in counters.items()])
    return counted.agg(*[c.alias(k) for k, c in counters.items()])


def scan_collection(spark: SparkSession, tables: str, max_rows: int = 10_000) -> DataFrame:
    """The rule table rebuilt from records held by the driver program.

    The rules are a small dimension: their size is checked before they are
    brought to the driver, and they come back as a bounded table with a
    declared schema.
    """
    from feedlens.operators.lookups import fits
    from feedlens.sources.jdbc import RULES_SCHEMA
    from feedlens.sources.memory import from_records
    from feedlens.tables import load
    rules = load(spark, tables, "temp_rules")
    if not fits(rules, max_rows):
        raise ValueError(f"rule table exceeds {max_rows} rows; read it as a table instead")
    return from_records(spark, [tuple(r) for r in rules.collect()], RULES_SCHEMA)
