"""Decoding raw records and text lines into typed rows, with a reject path.

Message records arrive in the layout of a message-queue source: ``topic``,
``partition``, ``offset``, ``key`` (binary), ``value`` (binary) and the broker
``timestamp``. A record is identified by ``(topic, partition, offset)``;
redelivered copies share that identity and are identical, so they are removed
after decoding, when rows are narrow, instead of shuffling raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.functions.text import (
    FIELD_SEPARATORS, digits_int, split_fields, split_tokens, trim_ascii,
)
from feedlens.functions.time import parse_compact_utc

RECORD_ID = ["topic", "partition", "offset"]

# Fields of a reading value. name is kept as a variant so a JSON string can be
# told apart from a number; numbers are read as text and checked strictly.
READING_SCHEMA = "name variant, age string, temp string, ct string"

# Extra fields of the extended topic, parsed only when asked for.
EXTENDED_FIELDS = ("num", "langage")

# Reasons a record is quarantined, in the order they are tested.
REJECT_REASONS = ("null_value", "not_object", "bad_name", "bad_number")


def _fence(df: DataFrame, computed: list[Column], keep: list[str]) -> DataFrame:
    """Materialise ``computed`` through a one-row ``inline``.

    Filters on the computed columns cannot be pushed below a generator, so the
    expensive expressions they depend on run once per row in the projection
    underneath (where common subexpressions are shared) instead of being
    copied into the filter condition.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def decode_record_values(records: DataFrame, extended: bool = False) -> DataFrame:
    """Add decoded reading fields and a reject ``reason`` to each record.

    Valid records (``reason`` null) hold one JSON object whose ``name`` is a
    non-empty JSON string and whose ``age``, ``temp`` and ``ct`` are JSON
    integers or strings of ASCII digits fitting int, int and bigint. Extra
    fields are ignored; a repeated field keeps its last occurrence.
    Also adds ``text`` (the value as UTF-8 text) and, when ``extended``,
    ``num`` and ``langage`` (JSON strings of the extended topic, else null).
    """
    schema = READING_SCHEMA + "".join(f", {f} variant" for f in EXTENDED_FIELDS if extended)
    staged = records.withColumn("text", J.utf8_text(F.col("value")))
    staged = staged.withColumn("_obj", J.is_json_object(F.col("text")))
    staged = staged.withColumn(
        "_f", F.when(F.col("_obj"), J.parse_fields(F.col("text"), schema)))
    name = J.json_string(F.col("_f.name"))
    age = J.json_integer(F.col("_f.age"), "int")
    temp = J.json_integer(F.col("_f.temp"), "int")
    ct = J.json_integer(F.col("_f.ct"), "bigint")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_obj"), F.lit("not_object"))
              .when(~F.coalesce(F.length(name) > 0, F.lit(False)), F.lit("bad_name"))
              .when(age.isNull() | temp.isNull() | ct.isNull(), F.lit("bad_number")))
    computed = [name.alias("name"), age.alias("age"), temp.alias("temp"), ct.alias("ct"),
                reason.alias("reason")]
    if extended:
        computed += [J.json_string(F.col(f"_f.{f}")).alias(f) for f in EXTENDED_FIELDS]
    return _fence(staged, computed, [*records.columns, "text"])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity; redelivered copies are dropped.

    Copies of a record are identical in every column, so a plain ``distinct``
    over the (already narrowed) columns removes them with a hash aggregate and
    map-side combining, without string aggregation buffers.
    """
    return df.distinct()


READING_COLUMNS = ["topic", "partition", "offset", "name", "age", "temp", "ct"]


def decode_readings(records: DataFrame, extra: tuple[str, ...] = ("timestamp",),
                    distinct: bool = True) -> DataFrame:
    """Valid readings, one per distinct record: ``topic, partition, offset,
    name, age, temp, ct`` plus the ``extra`` columns (arrival ``timestamp`` by
    default). Works on batch and streaming record frames.

    ``distinct=False`` keeps redelivered copies, saving the shuffle that
    removes them, for results that copies cannot change (maxima, distinct
    values).
    """
    decoded = decode_record_values(records, extended=any(f in extra for f in EXTENDED_FIELDS))
    valid = decoded.filter(F.col("reason").isNull()).select(*READING_COLUMNS, *extra)
    return distinct_records(valid) if distinct else valid


def decode_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, one per distinct record, with the first
    failing ``reason`` and the raw value as UTF-8 text (null when null)."""
    decoded = decode_record_values(records)
    rejected = decoded.filter(F.col("reason").isNotNull()).select(
        *RECORD_ID, "reason", F.col("value").cast("string").alias("value"))
    return distinct_records(rejected)


# ---------------------------------------------------------------------------
# Text lines


def _fields(line: Column, n: int, delimiter: str = ",") -> tuple[Column, list[Column]]:
    parts = split_fields(line, delimiter)
    return F.size(parts) == n, [trim_ascii(F.get(parts, i)) for i in range(n)]


def decode_wage_lines(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``country,name,yyyyMMddHHmmss,salary`` lines, adding ``reason``.

    Valid lines have exactly four comma-separated fields, each trimmed of ASCII
    whitespace: non-empty country and name, a 14-digit real UTC time and an
    integer salary fitting bigint. Output: ``offset, country, name, ct, salary``
    (``ct`` in epoch ms) plus ``reason`` (null when valid) and ``keep`` columns.
    """
    four, (country, name, time_text, salary_text) = _fields(F.col("line"), 4)
    ct = parse_compact_utc(time_text)
    salary = digits_int(salary_text, "bigint")
    reason = (F.when(~four, F.lit("field_count"))
              .when((F.length(country) == 0) | (F.length(name) == 0), F.lit("empty_field"))
              .when(ct.isNull(), F.lit("bad_time"))
              .when(salary.isNull(), F.lit("bad_salary")))
    return feed.select(
        "offset", *keep,
        F.when(four, country).alias("country"), F.when(four, name).alias("name"),
        F.when(four, ct).alias("ct"), F.when(four, salary).alias("salary"),
        reason.alias("reason"))


def valid_wages(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid wage rows: ``offset, country, name, ct, salary``."""
    return (decode_wage_lines(feed, keep).filter(F.col("reason").isNull())
            .drop("reason"))


def rejected_lines(decoded: DataFrame, id_col: str) -> DataFrame:
    """Quarantine rows of a decoded text feed: id, reason and the raw line."""
    return decoded.filter(F.col("reason").isNotNull()).select(id_col, "reason", "line")


def decode_device_lines(feed: DataFrame) -> DataFrame:
    """Parse ``deviceID,dt,deviceData`` lines, adding ``reason``.

    Exactly three comma-separated fields, each trimmed of ASCII whitespace:
    a non-empty device id, an integer ``dt`` and a reading that is either empty
    (the 220 baseline) or an integer. Output: ``seq, device_id, dt, reading,
    reason, line``.
    """
    three, (device, dt_text, reading_text) = _fields(F.col("line"), 3)
    dt = digits_int(dt_text, "int")
    reading = F.when(reading_text == "", F.lit(220)).otherwise(digits_int(reading_text, "int"))
    reason = (F.when(~three, F.lit("field_count"))
              .when(F.length(device) == 0, F.lit("empty_device"))
              .when(dt.isNull(), F.lit("bad_dt"))
              .when(reading.isNull(), F.lit("bad_reading")))
    return feed.select(
        "seq", F.when(three, device).alias("device_id"), F.when(three, dt).alias("dt"),
        F.when(three, reading).alias("reading"), reason.alias("reason"), "line")


def valid_devices(feed: DataFrame) -> DataFrame:
    """Valid device rows: ``seq, device_id, dt, reading``."""
    return (decode_device_lines(feed).filter(F.col("reason").isNull())
            .select("seq", "device_id", "dt", "reading"))


def parse_owner_lines(lines: DataFrame) -> DataFrame:
    """Owner list ``uid,deviceID`` lines to ``line_no, uid, device_id``.

    Lines without exactly two comma-separated fields, or with an empty trimmed
    field, are ignored.
    """
    two, (uid, device) = _fields(F.col("line"), 2)
    return (lines.select("line_no", F.when(two, uid).alias("uid"),
                         F.when(two, device).alias("device_id"))
            .filter((F.length("uid") > 0) & (F.length("device_id") > 0)))


def parse_lookup_lines(lines: DataFrame, key: str = "num", value: str = "remark") -> DataFrame:
    """Two-column lookup file lines to ``line_no, <key>, <value>``.

    Fields are split on runs of ASCII whitespace or commas, empty fields
    dropped; lines with fewer than two fields are ignored and further fields
    are ignored.
    """
    tokens = split_tokens(F.col("line"), FIELD_SEPARATORS)
    return (lines.select("line_no", tokens.alias("_t"))
            .filter(F.size("_t") >= 2)
            .select("line_no", F.get("_t", 0).alias(key), F.get("_t", 1).alias(value)))
