"""Fever alerts that late readings can still extend or join.

An alert is a stretch of readings in which any five successive ones lie within a time
bound. Whether two neighbours belong together depends on readings within that bound
only, so each visitor's time is cut into blocks, and a block knows the readings
a little beyond its ends. A late reading changes its own block, at most one more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import RECORD_ID, decode_readings
from feedlens.operators.running import Running, running
from feedlens.operators.windows import HOUR_MS, earlier, later, window_start
from feedlens.sinks.outputs import write_batch
from feedlens.streaming.jobs import TIMESTAMP_MS, _start
from feedlens.streaming.sequences import day_of

BLOCK_MS = HOUR_MS
READINGS = "name string, ct bigint, topic string, partition int, offset bigint, temp int, day int, batch bigint"


def in_blocks(hot: DataFrame, within_ms: int) -> DataFrame:
    """Each reading in its own ``block`` and in those that begin or end within the bound."""
    near = [window_start(t, BLOCK_MS) for t in (F.col("ct"), earlier(F.col("ct"), F.lit(within_ms)), later(F.col("ct"), within_ms))]
    return hot.withColumn("block", F.explode(F.array_distinct(F.array(*near))))


def alert_parts(placed: DataFrame, least: int, within_ms: int) -> DataFrame:
    """The parts of alerts among each block's own readings; ``placed`` comes from ``in_blocks``.

    ``begins`` tells an alert's first part from one that goes on from the block before.
    """
    ordered = Window.partitionBy("name", "block").orderBy("ct", *RECORD_ID)
    fifth = F.lead("ct", least - 1).over(ordered)
    # A difference beyond the largest bigint is null, and not close.
    close = F.coalesce(F.try_subtract(fifth, F.col("ct")) < within_ms, F.lit(False))
    rows = placed.select("*", fifth.alias("fifth"), close.alias("close"))
    rows = rows.withColumn("with_last", F.coalesce(F.max("close").over(ordered.rowsBetween(1 - least, -1)), F.lit(False)))
    rows = rows.withColumn("with_next", F.coalesce(F.lead("with_last").over(ordered), F.lit(False)))
    own = rows.filter((F.col("block") == window_start(F.col("ct"), BLOCK_MS)) & (F.col("with_last") | F.col("with_next")))
    own = own.withColumn("part", F.count_if(~F.col("with_last")).over(ordered))
    return own.groupBy("name", "block", "part").agg(
        (~F.min("with_last")).alias("begins"), F.min("ct").alias("first_ct"), F.max("ct").alias("last_ct"),
        F.min(F.when(~F.col("with_last"), F.col("fifth"))).alias("raised_ct"),
        F.count("*").alias("readings"), F.max("temp").alias("max_temp")).drop("part")


def run_fever_alerts(records: DataFrame, parts: str, checkpoint: str, threshold: int = 37, least: int = 5,
                     within_ms: int = 600_000, lateness: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep the parts of all alerts of a record stream in ``parts``; see ``alerts``.

    Files may come in any order. A batch looks again at the blocks that its readings can
    change, and reads the stored readings of their days; what it finds replaces all
    that those blocks gave before. Redelivered readings are known by their identity. Every
    reading counts however late, unless a ``lateness`` is given: then those further behind
    the newest one of earlier batches are left out, and days before that aren't read again.
    """
    kept = f"{checkpoint.rstrip('/')}/readings"
    hot = decode_readings(records, extra=(), distinct=False).filter(F.col("temp") >= threshold)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("name", "ct", *RECORD_ID, "temp")
        if lateness and batch_id:
            newest = spark.read.schema(READINGS).parquet(kept).filter(F.col("batch") < batch_id).agg(F.max("ct"))
            newest = F.timestamp_millis(F.greatest(F.least(F.lit(newest.first()[0]), F.lit(TIMESTAMP_MS)), F.lit(-TIMESTAMP_MS)))
            new = new.filter(F.col("ct") >= F.unix_millis(newest - F.lit(lateness).cast("interval")))
        (new.withColumn("day", day_of(F.col("ct"))).write.mode("overwrite").partitionBy("day")
         .parquet(f"{kept}/batch={batch_id}"))

        stored = spark.read.schema(READINGS).parquet(kept).filter(F.col("batch") <= batch_id)
        changed = in_blocks(stored.filter(F.col("batch") == batch_id), within_ms).select("name", "block").distinct()
        reach = F.array(earlier(F.col("block"), F.lit(within_ms)), later(F.col("block"), BLOCK_MS + within_ms))
        days = [r.day for r in changed.select(F.explode(reach).alias("t")).select(day_of(F.col("t")).alias("day")).distinct().collect()]
        near = stored.filter(F.col("day").isin(days)).drop("day", "batch").distinct()
        placed = in_blocks(near, within_ms).join(changed, ["name", "block"], "left_semi")
        write_batch(alert_parts(placed, least, within_ms), parts, batch_id)

    return _start(hot, "fever_alerts", checkpoint, write, available_now=available_now)


def alerts(parts: DataFrame) -> DataFrame:
    """One row per alert from the parts that ``run_fever_alerts`` keeps."""
    newest = parts.groupBy("name", "block").agg(F.max("batch").alias("batch"))
    parts = parts.join(newest, ["name", "block", "batch"])
    numbered = running(parts, ["name"], ["first_ct", "block"], [Running("alert", "count", F.col("begins"))])
    return (numbered.groupBy("name", "alert")
            .agg(F.min("first_ct").alias("first_ct"), F.max("last_ct").alias("last_ct"),
                 F.max(F.when(F.col("begins"), F.col("raised_ct"))).alias("raised_ct"),
                 F.sum("readings").alias("readings"), F.max("max_temp").alias("max_temp")).drop("alert"))
