"""Structured Streaming jobs: checkpointed ingest, consumer positions, the
visitor set, the reading index, wage windows and the screening dashboard.

Each job reads a replayable source (a message topic, or stored record files
with the same layout), keeps its progress and state in a checkpoint folder,
and writes idempotently: files per micro-batch id, or upserts under
deterministic keys, so a restarted query neither loses nor repeats results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.time import HOUR, format_epoch_ms
from feedlens.operators.decode import (
    READING_COLUMNS, RECORD_ID, decode_readings, decode_record_values, decode_rejects,
    decode_wage_lines,
)
from feedlens.operators.routing import ABNORMAL_TEMP, age_band
from feedlens.operators.running import MARKER, Running, running
from feedlens.operators.windows import HOUR_MS, MINUTE_MS, later, window_starts
from feedlens.sinks.outputs import write_batch
from feedlens.sinks.stores import add_to_hash, index_documents, upsert_values

ARRIVAL = ["timestamp", "topic", "partition", "offset"]


def distinct_record_stream(records: DataFrame) -> DataFrame:
    """Drop redelivered copies across micro-batches, however late they come.

    A record is known by topic, partition and offset alone, so files may arrive in
    any order. The state store keeps one identity for each record; jobs that
    write batches themselves use ``new_records``, which keeps no such state.
    """
    return records.dropDuplicates(RECORD_ID)


def new_records(batch: DataFrame, identities: str, batch_id: int) -> DataFrame:
    """The distinct records of a micro-batch that no earlier one has brought.

    The folder ``identities`` has a bit for each offset, in bitmaps of 32,768 offsets of
    a topic partition. They are nearly all ones, so they are stored in a fraction of
    their size. A batch is compared only with bitmaps in its own range of offsets.
    """
    place = ["topic", "partition", "bucket"]
    bucket = F.bitmap_bucket_number("offset").alias("bucket")
    distinct = batch.dropDuplicates(RECORD_ID).select("*", bucket)
    earlier = _earlier_batches(batch.sparkSession, identities, batch_id)
    if earlier is not None:
        low, high = distinct.agg(F.min("bucket"), F.max("bucket")).first()
        seen = (earlier.filter(F.col("bucket").between(F.lit(low), F.lit(high)))
                .groupBy(*place).agg(F.bitmap_or_agg("bits").alias("seen")))
        at = F.bitmap_bit_position("offset")
        byte = F.conv(F.hex(F.substring("seen", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        known = F.expr("shiftright(byte, int(bitmap_bit_position(offset) % 8)) % 2 = 1")
        distinct = (distinct.join(seen, place, "left").withColumn("byte", byte)
                    .filter(~F.coalesce(known, F.lit(False))))
    distinct = distinct.select(*batch.columns).persist()
    bits = distinct.groupBy("topic", "partition", bucket).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
    write_batch(bits.sortWithinPartitions("bucket"), identities, batch_id)
    return distinct


def _start(df: DataFrame, name: str, checkpoint: str, fn=None, output_mode: str = "append",
           trigger_ms: int | None = None, available_now: bool = False) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint) \
               .outputMode(output_mode)
    if fn is not None:
        writer = writer.foreachBatch(fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_ms:
        writer = writer.trigger(processingTime=f"{trigger_ms} milliseconds")
    return writer.start()


INGEST_METRICS = "ingest_counts"


def ingest_readings(records: DataFrame, table: str, rejects: str, checkpoint: str,
                    trigger_ms: int = 5000, available_now: bool = False) -> StreamingQuery:
    """Decode a record stream into a readings table and a quarantine table.

    Progress is checkpointed every ``trigger_ms`` (5 s by default). Each
    micro-batch is written to its own ``batch=<id>`` folder, replaced on
    replay, so the table read back holds every distinct record exactly once.
    The counts of records read, valid and rejected, redelivered copies included,
    are published for each micro-batch as observed metrics named
    ``ingest_counts`` in the query progress.
    """
    decoded = decode_record_values(records).observe(
        INGEST_METRICS, F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))

    def write(read: DataFrame, batch_id: int) -> None:
        read.persist()
        batch = new_records(read, f"{checkpoint.rstrip('/')}/identities", batch_id)
        write_batch(batch.filter(F.col("reason").isNull()).select(*READING_COLUMNS), table, batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()).select(
            *RECORD_ID, "reason", F.col("value").cast("string").alias("value")), rejects, batch_id)
        batch.unpersist()
        read.unpersist()

    return _start(decoded, "ingest_readings", checkpoint, write,
                  trigger_ms=trigger_ms, available_now=available_now)


def quarantine_records(records: DataFrame, rejects: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write undecodable records once each, with the first reason, for jobs whose own
    output has no place for them."""
    bad = decode_record_values(records).filter(F.col("reason").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_records(batch, f"{checkpoint.rstrip('/')}/identities", batch_id)
        write_batch(new.select(*RECORD_ID, "reason", F.col("value").cast("string").alias("value")), rejects, batch_id)
        new.unpersist()

    return _start(bad, "quarantine", checkpoint, write, available_now=available_now)


def track_offsets(records: DataFrame, factory: Callable, checkpoint: str,
                  separator: str = "", available_now: bool = False) -> StreamingQuery:
    """Keep the last offset read per topic partition in a key-value store.

    The key is topic and partition joined by ``separator`` (none by default),
    the value the JSON of topic, partition, offset and the write time.
    """
    latest = records.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.concat("topic", F.lit(separator), F.col("partition").cast("string")).alias("store_key"),
            F.to_json(F.struct("topic", "partition", F.col("offset").cast("string").alias("offset"),
                               F.unix_millis(F.current_timestamp()).cast("string").alias("ct")))
            .alias("doc"))
        upsert_values(rows, "store_key", "doc", factory, version=batch_id)

    return _start(latest, "track_offsets", checkpoint, write, output_mode="update",
                  available_now=available_now)


def register_visitors(records: DataFrame, factory: Callable, checkpoint: str,
                      hash_name: str = "PersonName", available_now: bool = False) -> StreamingQuery:
    """Add every decoded visitor name to one hash of a key-value store. A copy of
    a record adds a name that is there already, so copies aren't looked for."""
    readings = decode_readings(records, extra=(), distinct=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_to_hash(batch, hash_name, "name", factory, version=batch_id)

    return _start(readings, "register_visitors", checkpoint, write, available_now=available_now)


def index_readings(records: DataFrame, factory: Callable, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Index each reading under name + event time.

    A document carries its reading's place in arrival order and gives way only to a
    later one, in whichever micro-batch either comes.
    """
    readings = decode_readings(records, distinct=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = (batch.withColumn("doc_id", F.concat("name", F.col("ct").cast("string")))
                .groupBy("doc_id")
                .agg(F.max_by(F.struct("name", "age", "temp", "ct"), F.struct(*ARRIVAL)).alias("d"),
                     F.max(F.struct(*ARRIVAL)).alias("at"))
                .select("doc_id", "d.*", F.unix_micros("at.timestamp").alias("micros"), "at.topic",
                        "at.partition", "at.offset"))
        index_documents(docs, "doc_id", factory, version=batch_id, fields=["name", "age", "temp", "ct"],
                        order=["micros", "topic", "partition", "offset"])

    return _start(readings, "index_readings", checkpoint, write, available_now=available_now)


def wage_window_stream(lines: DataFrame, window: str = "10 seconds",
                       lateness: str = "0 seconds") -> DataFrame:
    """Top salary and count per country and tumbling event-time window.

    The watermark trails the largest event time by ``lateness``; in append
    mode each window is emitted once, when the watermark passes its end, and
    rows behind a closed window are dropped.
    """
    parsed = decode_wage_lines(lines).filter(F.col("reason").isNull())
    return (parsed.withColumn("ts", F.timestamp_millis("ct"))
            .withWatermark("ts", lateness)
            .groupBy("country", F.window("ts", window))
            .agg(F.max("salary").alias("max_salary"), F.count(F.lit(1)).alias("total_count"))
            .select("country", "max_salary", "total_count",
                    F.unix_millis(F.col("window.start")).alias("begin"),
                    F.unix_millis(F.col("window.end")).alias("end")))


# Event times, in ms, that a timestamp holds with room for a window around it.
TIMESTAMP_MS = 9_200_000_000_000_000


def _with_watermark(df: DataFrame, lateness: str | None) -> DataFrame:
    """Event time as ``ts``; with a ``lateness``, rows further behind are dropped
    and finished windows leave the state. A time that no timestamp holds becomes the
    nearest one, so such a row doesn't stop the stream."""
    within = F.greatest(F.least(F.col("ct"), F.lit(TIMESTAMP_MS)), F.lit(-TIMESTAMP_MS))
    df = df.withColumn("ts", F.timestamp_millis(within))
    return df.withWatermark("ts", lateness) if lateness else df


def _by_window(df: DataFrame, key: str, size_ms: int, slide_ms: int, lateness: str | None,
               *aggs: Column) -> DataFrame:
    """Aggregate per key and event-time window of a stream from ``_with_watermark``.

    Spark's own windows leave the state with the watermark. Without one, bounds are
    computed from ``ct`` itself, which covers every event time.
    """
    if lateness:
        window = F.window("ts", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
        return (df.groupBy(key, window).agg(*aggs)
                .withColumns({"window_start": F.unix_millis("window.start"), "window_end": F.unix_millis("window.end")}))
    starts = df.withColumn("window_start", F.explode(window_starts(F.col("ct"), size_ms, slide_ms)))
    return starts.groupBy(key, "window_start").agg(*aggs).withColumn("window_end", later(F.col("window_start"), size_ms))


def _distinct_readings(records: DataFrame, lateness: str | None) -> DataFrame:
    """Readings with their event time. Copies share it, so with a watermark the
    identities of closed windows leave the state as well."""
    readings = _with_watermark(decode_readings(records, extra=(), distinct=False), lateness)
    return readings.dropDuplicatesWithinWatermark(RECORD_ID) if lateness else readings.dropDuplicates(RECORD_ID)


def wage_session_stream(lines: DataFrame, gap_ms: int = 60_000,
                        lateness: str | None = None) -> DataFrame:
    """Salary sums per country over event-time sessions of a wage stream.

    A gap of exactly ``gap_ms`` keeps a session open, so the session window
    gap is one millisecond longer. By default every row counts however late, and
    the stream needs complete output mode. With a ``lateness``, a session is
    emitted once, when the watermark passes its end (append mode), and later
    rows are dropped.
    """
    parsed = decode_wage_lines(lines).filter(F.col("reason").isNull())
    return (_with_watermark(parsed, lateness)
            .groupBy("country", F.session_window("ts", f"{gap_ms + 1} milliseconds"))
            .agg(F.min("ct").alias("session_start"),
                 (F.max("ct") + F.lit(gap_ms)).alias("session_end"),
                 F.sum("salary").alias("salary_sum"), F.count(F.lit(1)).alias("rows"))
            .select("country", "session_start", "session_end", "salary_sum", "rows"))


def arrival_window_stream(records: DataFrame, rules: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per temperature class and window of processing time: count and top
    temperature. Rows are stamped with the wall clock as they are processed,
    so results are reported in update mode."""
    from feedlens.operators.lookups import classify_by_range
    readings = decode_readings(distinct_record_stream(records), extra=())
    classified = classify_by_range(readings, rules).filter(F.col("classify").isNotNull())
    return (classified.withColumn("arrival", F.current_timestamp())
            .groupBy("classify", F.window("arrival", window))
            .agg(F.count(F.lit(1)).alias("count"), F.max("temp").alias("max_temp"))
            .select("classify", F.unix_millis(F.col("window.start")).alias("window_start"),
                    F.unix_millis(F.col("window.end")).alias("window_end"), "count", "max_temp"))


def run_wage_windows(lines: DataFrame, table: str, rejects: str, checkpoint: str,
                     trigger_ms: int = 500, available_now: bool = False,
                     lateness: str = "0 seconds", output_mode: str = "append") -> list[StreamingQuery]:
    """Wage job: windows to a table, unparsable lines to a side output.

    In ``append`` mode each window is written once, when closed. With an
    allowed ``lateness`` and ``update`` mode, a window's updated result is
    written again for every micro-batch with accepted late rows, until the
    watermark passes its end plus the lateness. Two queries over the same
    source, each with its own checkpoint below ``checkpoint``; both write
    idempotently per micro-batch.
    """
    windows = wage_window_stream(lines, lateness=lateness)
    bad = decode_wage_lines(lines, keep=("line",)).filter(F.col("reason").isNotNull()) \
        .select("offset", "reason", "line")
    return [
        _start(windows, "wage_windows", f"{checkpoint}/windows",
               lambda b, i: write_batch(b, table, i), output_mode=output_mode,
               trigger_ms=trigger_ms, available_now=available_now),
        _start(bad, "wage_rejects", f"{checkpoint}/rejects",
               lambda b, i: write_batch(b, rejects, i), trigger_ms=trigger_ms, available_now=available_now),
    ]


def classify_window_stream(records: DataFrame, rules: DataFrame, lateness: str | None = None,
                           size_ms: int = 10 * MINUTE_MS, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Per temperature class and sliding event-time window: count, top and
    truncated mean temperature, over a record stream.

    The rules are read once, flattened into disjoint intervals and replicated
    to every task (a stream-static broadcast join); readings without a class
    are left out. Every reading counts however late (update mode), unless a
    ``lateness`` bounds the state: then an event-time watermark closes windows and
    drops what comes after.
    """
    from feedlens.operators.lookups import classify_by_range
    readings = _distinct_readings(records, lateness)
    classified = classify_by_range(readings, rules).filter(F.col("classify").isNotNull())
    return (_by_window(classified, "classify", size_ms, slide_ms, lateness, F.count(F.lit(1)).alias("count"),
                       F.max("temp").alias("max_temp"), F.sum("temp").alias("_sum"))
            .select("classify", "window_start", "window_end", "count", "max_temp",
                    F.expr("_sum div count").alias("avg_temp")))


def early_window_max(records: DataFrame, checkpoint: str, sink: Callable,
                     interval: str = "10 seconds", window_ms: int = HOUR_MS,
                     lateness: str | None = None) -> StreamingQuery:
    """Top temperature per age and event-time window, reported early.

    Every ``interval`` of wall-clock time the query emits the windows whose
    maximum changed (update mode). Every reading counts however late, unless a
    ``lateness`` is given: then a window's state is dropped once the event-time
    watermark passes its end, and its last report is final. ``sink`` receives
    each micro-batch and its id.
    """
    readings = _distinct_readings(records, lateness)
    tops = (_by_window(readings, "age", window_ms, window_ms, lateness, F.max("temp").alias("max_temp"))
            .select("age", "window_start", "window_end", "max_temp"))
    return (tops.writeStream.queryName("early_window_max").outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(processingTime=interval).start())


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by micro-batches before ``batch_id``; None for the first one.

    Each batch writes its folder, so for a later batch a missing one is an error.
    """
    return spark.read.parquet(path).filter(F.col("batch") < batch_id) if batch_id else None


def _previous_snapshot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state snapshot written by the micro-batch before ``batch_id``; None for
    the first one. If it is missing, totals can't go on from it, and reading fails."""
    return spark.read.parquet(f"{path}/batch={batch_id - 1}") if batch_id else None


def _continued(traced: DataFrame, before: DataFrame | None, key: str | list[str], aggs: list[Running]) -> DataFrame:
    """Running values that go on from the totals ``before``."""
    if before is None:
        return traced
    keys = [key] if isinstance(key, str) else key
    before = before.select(*keys, *[F.col(a.name).alias(f"_prev_{a.name}") for a in aggs])
    joined = traced.join(before, keys, "left")
    return joined.withColumns({a.name: _together(a, F.col(f"_prev_{a.name}")) for a in aggs}).drop(
        *[f"_prev_{a.name}" for a in aggs])


def _together(agg: Running, before: Column) -> Column:
    if agg.kind in ("sum", "count"):
        return F.coalesce(before, F.lit(0)) + F.col(agg.name)
    return (F.greatest if agg.kind == "max" else F.least)(before, F.col(agg.name))


def _with_firsts(readings: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Readings with a marker row before each visitor's first one in its age band,
    unless ``seen`` has them already."""
    firsts = (readings.groupBy("age_range", "name").agg(F.min(F.struct(*ARRIVAL)).alias("f"))
              .select("age_range", "name", "f.*"))
    if seen is not None:
        firsts = firsts.join(seen, ["age_range", "name"], "left_anti")
    markers = firsts.select(*ARRIVAL, "age_range", F.lit(None).cast("int").alias("temp"), F.lit(1).alias(MARKER))
    data = readings.select(*ARRIVAL, "age_range", "temp", F.lit(0).alias(MARKER))
    return data.unionByName(markers).withColumn("_rank", -F.col(MARKER))


def _carry_running(spark: SparkSession, rows: DataFrame, keys: list[str], aggs: list[Running],
                   state: str, batch_id: int, order: list[str]) -> DataFrame:
    """Running aggregates of one micro-batch, continued from earlier batches.

    After each batch the totals of every key seen so far are written as one
    snapshot, ``state/batch=<id>``; the next batch reads only the snapshot
    before it. A replayed batch rewrites its own snapshot from the same input.
    """
    prev = _previous_snapshot(spark, state, batch_id)
    traced = _continued(running(rows, keys, order, aggs), prev, keys, aggs)
    last = _totals(traced, keys, [a.name for a in aggs], order)
    if prev is not None:
        last = last.unionByName(prev.join(last.select(*keys), keys, "left_anti"))
    write_batch(last, state, batch_id)
    return traced


def _totals(traced: DataFrame, keys: list[str], aggs: list[str], order: list[str]) -> DataFrame:
    """The last running values of each key."""
    last = F.max_by(F.struct(*aggs), F.struct(*order))
    return traced.groupBy(*keys).agg(last.alias("l")).select(*keys, *[F.col(f"l.{a}").alias(a) for a in aggs])


def run_screening(records: DataFrame, state: str, checkpoint: str, rejects: str,
                  visitors: Callable, traffic_index: Callable, abnormal_index: Callable,
                  threshold: int = ABNORMAL_TEMP, hash_name: str = "PersonName",
                  available_now: bool = False) -> StreamingQuery:
    """Screening job over a record stream.

    Per micro-batch: quarantine undecodable records, add visitor names to
    the visitor set, and index running traffic documents per age band
    (visits, distinct visitors, top temperature; id = band + visits) and
    abnormal documents per event hour (count and top temperature of readings
    above ``threshold``; id = hour + count).

    Documents follow arrival order, and a reading from before an earlier batch's last one
    changes those behind it. So each batch takes up the stored readings of its own hours of
    arrival and later ones, and the totals of the hours before, which are kept per hour.
    """
    spark = records.sparkSession
    hour_us = 3_600_000_000

    def write(read: DataFrame, batch_id: int) -> None:
        batch = new_records(read, f"{state}/identities", batch_id)
        write_batch(decode_rejects(batch), rejects, batch_id)
        readings = (decode_readings(batch, distinct=False)
                    .select(*ARRIVAL, "name", age_band(F.col("age")).alias("age_range"), "temp", "ct").persist())
        add_to_hash(readings, hash_name, "name", visitors, version=batch_id)

        earlier = {name: _earlier_batches(spark, f"{state}/{name}", batch_id) for name in ("readings", "traffic", "abnormal", "seen")}
        arrived = F.unix_micros("timestamp")
        block = (arrived - F.pmod(arrived, F.lit(hour_us))).alias("block")
        write_batch(readings.sortWithinPartitions("timestamp"), f"{state}/readings", batch_id)
        write_batch(readings.groupBy(block, "age_range").agg(F.count("*").alias("pv"), F.max("temp").alias("max_temp")),
                    f"{state}/traffic", batch_id)
        write_batch(hot(readings).groupBy(block, "hour").agg(F.count("*").alias("sum"), F.max("temp").alias("max_temp")),
                    f"{state}/abnormal", batch_id)
        write_batch(readings.groupBy("age_range", "name").agg(F.min(arrived).alias("first")), f"{state}/seen", batch_id)
        first = readings.agg(F.min(arrived)).first()[0]
        if first is not None:
            index(readings, earlier, first, batch_id)
        readings.unpersist()
        batch.unpersist()

    def hot(readings: DataFrame) -> DataFrame:
        return readings.filter(F.col("temp") > threshold).withColumn("hour", format_epoch_ms(F.col("ct"), HOUR))

    def index(readings: DataFrame, earlier: dict[str, DataFrame | None], first: int, batch_id: int) -> None:
        """Documents of all readings from the time ``first`` on."""
        since = first - first % hour_us
        traffic_before = abnormal_before = seen = None
        if batch_id:
            stored = earlier["readings"].filter(F.col("timestamp") >= F.timestamp_micros(F.lit(since)))
            readings = stored.drop("batch").unionByName(readings)
            seen = earlier["seen"].filter(F.col("first") < since).select("age_range", "name").distinct()
            abnormal_before = earlier["abnormal"].filter(F.col("block") < since).groupBy("hour").agg(
                F.sum("sum").alias("sum"), F.max("max_temp").alias("max_temp"))
            traffic_before = earlier["traffic"].filter(F.col("block") < since).groupBy("age_range").agg(
                F.sum("pv").alias("pv"), F.max("max_temp").alias("max_temp")).join(
                seen.groupBy("age_range").agg(F.count("*").alias("uv")), "age_range")
        changed = F.col("timestamp") >= F.timestamp_micros(F.lit(first))
        traffic = _continued(running(_with_firsts(readings, seen), ["age_range"], [*ARRIVAL, "_rank"], traffic_values),
                             traffic_before, "age_range", traffic_values)
        docs = traffic.filter((F.col(MARKER) == 0) & changed).select(
            F.concat("age_range", F.col("pv").cast("string")).alias("doc_id"), "age_range", "pv", "uv", "max_temp")
        index_documents(docs, "doc_id", traffic_index, version=batch_id)
        abnormal = _continued(running(hot(readings), ["hour"], ARRIVAL, abnormal_values), abnormal_before, "hour", abnormal_values)
        index_documents(abnormal.filter(changed).select(
            F.concat("hour", F.col("sum").cast("string")).alias("doc_id"), "hour", "sum", "max_temp"),
            "doc_id", abnormal_index, version=batch_id)

    traffic_values = [Running("pv", "sum", (F.lit(1) - F.col(MARKER)).cast("bigint")),
                      Running("uv", "sum", F.col(MARKER).cast("bigint")),
                      Running("max_temp", "max", F.col("temp"))]
    abnormal_values = [Running("sum", "count", F.lit(True)), Running("max_temp", "max", F.col("temp"))]

    return _start(records, "screening", checkpoint, write, available_now=available_now)
