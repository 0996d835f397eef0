"""Device alarms, closed or still open, with the owner on file when each began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import decode_device_lines, parse_owner_lines, rejected_lines, valid_devices
from feedlens.operators.lookups import latest_per_key, owner_of
from feedlens.operators.patterns import BASELINE, number_before
from feedlens.operators.running import Running, running
from feedlens.sinks.outputs import write_batch
from feedlens.streaming.jobs import _previous_snapshot, _start

PLACE = "struct<seq: bigint, dt: int>"


def stretches(rows: DataFrame, baseline: int = BASELINE) -> DataFrame:
    """Sum up each device's rows between baseline readings: ``start`` (first reading above
    it), ``duration``, ``peak`` and ``close`` (the baseline reading at the end).

    Such sums can be added up, so a busy device is spread over tasks, and an alarm
    that a micro-batch leaves open goes on in stretch 0 of the next.
    """
    is_base, is_high = F.col("reading") == baseline, F.col("reading") > baseline
    cut = running(rows, ["device_id"], ["seq"], [Running("stretch", "count", is_base)], inclusive=False)
    place = F.struct("seq", "dt")
    return cut.groupBy("device_id", "stretch").agg(
        F.min(F.when(is_high, place)).cast(PLACE).alias("start"), F.count_if(is_high).alias("duration"),
        F.max(F.when(is_high, F.col("reading"))).alias("peak"), F.max(F.when(is_base, place)).cast(PLACE).alias("close"))


def alarms_after(rows: DataFrame, held: DataFrame | None) -> DataFrame:
    """Alarms among ``rows``, which go on with the open ones ``held`` from before."""
    sums = stretches(rows)
    if held is not None:
        sums = (sums.unionByName(held.withColumns({"stretch": F.lit(0).cast("bigint"), "close": F.lit(None).cast(PLACE)}))
                .groupBy("device_id", "stretch")
                .agg(F.min("start").alias("start"), F.sum("duration").alias("duration"), F.max("peak").alias("peak"),
                     F.max("close").alias("close")))
    return sums.filter("duration > 0").drop("stretch")


def run_device_alarms(feed: DataFrame, table: str, state: str, rejects: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Write every alarm of a stream of device lines (``seq, line``, ascending from one
    micro-batch to the next) when it opens, goes on or closes; its newest row counts.

    The ``state`` holds the open alarms, at most one for each device.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_device_lines(batch).persist()
        write_batch(rejected_lines(decoded, "seq"), rejects, batch_id)
        rows = decoded.filter("reason IS NULL").select("device_id", "seq", "dt", "reading")
        alarms = alarms_after(rows, _previous_snapshot(batch.sparkSession, f"{state}/open", batch_id)).persist()
        write_batch(alarms, table, batch_id)
        write_batch(alarms.filter("close IS NULL").drop("close"), f"{state}/open", batch_id)
        alarms.unpersist()
        decoded.unpersist()

    return _start(feed, "device_alarms", checkpoint, write, available_now=available_now)


def run_device_report(feed: DataFrame, owners: DataFrame, table: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Write each alarm once, when it closes, with the device's owner.

    ``owners`` are the lines of the owner list (``line_no, line``), read anew for each
    micro-batch. Open alarms are kept below ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        state = f"{checkpoint.rstrip('/')}/open"
        alarms = alarms_after(valid_devices(batch), _previous_snapshot(batch.sparkSession, state, batch_id)).persist()
        closed = alarms.filter("close IS NOT NULL").select(
            "device_id", F.col("start.dt").alias("start_dt"), number_before(F.col("close.dt")).alias("stop_dt"),
            F.col("duration").cast("int").alias("duration"), F.col("close.seq").alias("close_seq"))
        owner = latest_per_key(parse_owner_lines(owners), "device_id", ["uid"], "line_no")
        write_batch(owner_of(closed, owner).select(
            "uid", "device_id", "start_dt", "stop_dt", "duration", "close_seq"), table, batch_id)
        write_batch(alarms.filter("close IS NULL").drop("close"), state, batch_id)
        alarms.unpersist()

    return _start(feed, "device_report", checkpoint, write, available_now=available_now)


def track_owners(lines: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep all owner lines of a stream, as later ones affect later alarms only."""
    return _start(parse_owner_lines(lines), "device_owners", checkpoint, lambda b, i: write_batch(b, table, i),
                  available_now=available_now)


def owned_alarms(alarms: DataFrame, owners: DataFrame, seq_per_line: int) -> DataFrame:
    """The newest state of each alarm with its owner.

    Owner line n counts from device line ``seq_per_line * n`` on. Each alarm takes the last
    line before it, found in one ordered pass over both.
    """
    newest = alarms.groupBy("device_id", F.col("start.seq").alias("start_seq")).agg(
        F.max_by(F.struct("start.dt", "close", "duration", "peak"), "batch").alias("a"))
    known = F.try_multiply(F.col("line_no"), F.lit(seq_per_line).cast("bigint"))
    events = newest.select("device_id", F.col("start_seq").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("uid"), "a")
    events = owners.select("device_id", known.alias("at"), F.lit(0), "uid", F.lit(None)).filter("at IS NOT NULL").unionAll(
        events).toDF("device_id", "at", "kind", "line_uid", "a")
    owned = running(events, ["device_id"], ["at", "kind"], [Running("uid", "last", F.col("line_uid"))]).filter("kind = 1")
    return owned.select("device_id", F.col("at").alias("start_seq"), F.col("a.dt").alias("start_dt"), F.col("a.close.seq").alias("close_seq"),
                        (F.col("a.close.dt").cast("bigint") - 1).alias("stop_dt"), "a.duration", "a.peak", "uid")
