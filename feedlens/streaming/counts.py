"""Results of temperature classes that come by number of readings, not by time.

Readings are numbered by prefix counts over blocks of the arrival order, continued from
one micro-batch to the next, so no task holds a whole class. Rules are read anew for each
micro-batch: a changed rule applies to later readings only. Micro-batches must come in
arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import decode_readings
from feedlens.operators.lookups import classify_by_range
from feedlens.operators.running import Running
from feedlens.operators.windows import MINUTE_MS, later, window_start
from feedlens.sinks.outputs import write_batch
from feedlens.streaming.jobs import ARRIVAL, _carry_running, _previous_snapshot, _start, new_records

Rules = Callable[[], DataFrame]


def _classified(batch: DataFrame, rules: Rules) -> DataFrame:
    readings = decode_readings(batch, distinct=False).select("ct", "temp", *ARRIVAL)
    return classify_by_range(readings, rules()).filter("classify IS NOT NULL")


def run_count_windows(records: DataFrame, rules: Rules, table: str, state: str, checkpoint: str, n: int = 10,
                      available_now: bool = False) -> StreamingQuery:
    """Per class, one result for every ``n`` readings; an incomplete window waits in the
    ``state`` for its last ones."""
    key = ["classify", "window_no"]

    def write(read: DataFrame, batch_id: int) -> None:
        batch = new_records(read, f"{state}/identities", batch_id)
        numbered = _carry_running(batch.sparkSession, _classified(batch, rules), ["classify"],
                                  [Running("position", "count", F.lit(True))], f"{state}/positions", batch_id, ARRIVAL)
        place = F.struct(*ARRIVAL, "ct")
        parts = numbered.groupBy("classify", F.expr(f"(position - 1) div {n} + 1").alias("window_no")).agg(
            F.count("*").alias("count"), F.min(place).alias("first"), F.max(place).alias("last"))
        held = _previous_snapshot(batch.sparkSession, f"{state}/open", batch_id)
        if held is not None:
            parts = parts.unionByName(held).groupBy(*key).agg(
                F.sum("count").alias("count"), F.min("first").alias("first"), F.max("last").alias("last"))
        parts = parts.persist()
        write_batch(parts.filter(F.col("count") == n).select(
            *key, "count", F.col("first.ct").alias("first_ct"), F.col("last.ct").alias("last_ct")), table, batch_id)
        write_batch(parts.filter(F.col("count") < n), f"{state}/open", batch_id)
        parts.unpersist()
        batch.unpersist()

    return _start(records, "count_windows", checkpoint, write, available_now=available_now)


def run_triggered_windows(records: DataFrame, rules: Rules, table: str, state: str, checkpoint: str, n: int = 10,
                          size_ms: int = 10 * MINUTE_MS, available_now: bool = False) -> StreamingQuery:
    """Per class and event-time window, the count and top temperature so far each time
    that the count reaches a multiple of ``n``."""
    def write(read: DataFrame, batch_id: int) -> None:
        batch = new_records(read, f"{state}/identities", batch_id)
        rows = _classified(batch, rules).withColumn("window_start", window_start(F.col("ct"), size_ms))
        totals = [Running("count", "count", F.lit(True)), Running("max_temp", "max", F.col("temp"))]
        traced = _carry_running(batch.sparkSession, rows, ["classify", "window_start"], totals, f"{state}/windows", batch_id, ARRIVAL)
        write_batch(traced.filter(F.col("count") % n == 0).select(
            "classify", "window_start", later(F.col("window_start"), size_ms).alias("window_end"), "count", "max_temp"), table, batch_id)
        batch.unpersist()

    return _start(records, "triggered_windows", checkpoint, write, available_now=available_now)
