"""Live screening board: the figures of each age band and hour as they stood at every
tick of the clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import decode_readings, decode_rejects
from feedlens.operators.routing import age_band
from feedlens.operators.windows import HOUR_MS, later, window_start
from feedlens.sinks.outputs import write_batch
from feedlens.streaming.jobs import _start, new_records

# Ticks of the clock: every ten seconds, two seconds after the full ones.
TICK_MS, OFFSET_MS = 10_000, 2_000

HOUR = ["age_range", "window_start"]


def next_tick(ms: Column) -> Column:
    """The first tick after a time."""
    return ms + F.lit(TICK_MS) - F.pmod(ms - F.lit(OFFSET_MS), F.lit(TICK_MS))


def first_shown(arrival: Column, start: Column) -> Column:
    """When the board first counts a reading of the hour from ``start``: at a tick inside
    the hour, at its end, or at the tick after a later arrival."""
    end, tick = later(start, HOUR_MS), next_tick(arrival)
    return F.when(arrival < end, F.least(end, F.greatest(tick, later(start, OFFSET_MS)))).otherwise(tick)


def run_traffic_board(records: DataFrame, state: str, rejects: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Keep what each micro-batch adds to the board; ``board`` puts it together.

    A batch writes its counts by hour and tick, and its visitors with the tick that
    first shows them. Both add up in any order, so no batch reads what others wrote.
    """
    def write(read: DataFrame, batch_id: int) -> None:
        batch = new_records(read, f"{state}/identities", batch_id)
        write_batch(decode_rejects(batch), rejects, batch_id)
        arrival, start = F.unix_millis("timestamp"), F.col("window_start")
        readings = (decode_readings(batch, distinct=False)
                    .select(age_band(F.col("age")).alias("age_range"), window_start(F.col("ct"), HOUR_MS).alias("window_start"),
                            "name", "temp", arrival.alias("arrival"))
                    .withColumn("emit_at", first_shown(F.col("arrival"), start)).persist())
        counts = readings.groupBy(*HOUR, "emit_at").agg(F.count("*").alias("pv"), F.max("temp").alias("max_temp"),
                                                        F.max(next_tick(F.col("arrival"))).alias("clock"))
        write_batch(counts, f"{state}/counts", batch_id)
        write_batch(readings.groupBy(*HOUR, "name").agg(F.min("emit_at").alias("emit_at")), f"{state}/visitors", batch_id)
        readings.unpersist()
        batch.unpersist()

    return _start(records, "traffic_board", checkpoint, write, available_now=available_now)


def board(counts: DataFrame, visitors: DataFrame) -> DataFrame:
    """All that the board has shown up to the first tick after the last arrival.

    Each band and hour has a row for every tick inside the hour (``early``), one for its
    end (``final``) and one for each later tick with new readings (``late``), as soon as it has
    readings. An hour has few such times however many its readings are.
    """
    clock = counts.agg(F.max("clock")).first()[0]
    firsts = visitors.groupBy(*HOUR, "name").agg(F.min("emit_at").alias("emit_at"))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("int")
    added = (counts.select(*HOUR, "emit_at", "pv", zero.alias("uv"), "max_temp")
             .unionAll(firsts.select(*HOUR, "emit_at", zero, F.lit(1).cast("bigint"), none))
             .filter(F.col("emit_at") <= F.lit(clock).cast("bigint"))
             .groupBy(*HOUR, "emit_at").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"), F.max("max_temp").alias("max_temp")))

    end = later(F.col("window_start"), HOUR_MS)
    ticks = F.when(F.col("first") < end, F.sequence("first", end - 1, F.lit(TICK_MS))).otherwise(F.array().cast("array<bigint>"))
    shown = (added.groupBy(*HOUR).agg(F.min("emit_at").alias("first")).filter(F.col("first") <= end)
             .select(*HOUR, F.explode(F.array_append(ticks, end)).alias("emit_at"))
             .filter(F.col("emit_at") <= F.lit(clock).cast("bigint")))
    merged = (added.withColumn("shown", F.col("emit_at") > end)
              .unionAll(shown.select(*HOUR, "emit_at", zero, zero, none, F.lit(True))))
    so_far = Window.partitionBy(*HOUR).orderBy("emit_at", "shown").rowsBetween(Window.unboundedPreceding, 0)
    kind = F.when(F.col("emit_at") < end, "early").when(F.col("emit_at") == end, "final").otherwise("late")
    return (merged.select(*HOUR, "emit_at", kind.alias("kind"), F.sum("pv").over(so_far).alias("pv"),
                          F.sum("uv").over(so_far).alias("uv"), F.max("max_temp").over(so_far).alias("max_temp"), "shown")
            .filter("shown").drop("shown"))
