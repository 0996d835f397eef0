"""Runs of neighbouring readings of a kind, kept right as late readings arrive.

Whether a run matches depends on the readings within its time bound only. So a
micro-batch looks again at the blocks of event time that its readings can change, and
what it finds there replaces what earlier ones found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import RECORD_ID, decode_readings, decode_rejects
from feedlens.operators.patterns import match_consecutive
from feedlens.operators.windows import HOUR_MS, MINUTE_MS, earlier, later, window_start
from feedlens.sinks.outputs import write_batch
from feedlens.streaming.jobs import _start, new_records

BLOCK_MS = 10 * MINUTE_MS
EVENT = ["ct", *RECORD_ID]
READINGS = "ct bigint, topic string, partition int, offset bigint, is_a boolean, block bigint, day int, batch bigint"

# Stored readings lie in a folder for each day; all times outside these days share two.
DAY_MS, LAST_DAY = 24 * HOUR_MS, 60_000


def day_of(time: Column) -> Column:
    return F.greatest(F.lit(-1), F.least(F.lit(LAST_DAY), F.floor(time / DAY_MS))).cast("int")


def run_consecutive_matches(records: DataFrame, is_a: Column, table: str, state: str, rejects: str, checkpoint: str,
                            min_a: int = 2, within_ms: int = 180_000, available_now: bool = False) -> StreamingQuery:
    """Keep the matches of ``patterns.match_consecutive`` over a record stream in
    ``table``; ``matches`` reads them.

    ``is_a`` is a condition on a decoded reading. Files may come in any order and every
    reading counts however late. ``within_ms`` is at most BLOCK_MS. A batch reads the
    stored readings of the days that it touches.
    """
    if within_ms > BLOCK_MS:
        raise ValueError(f"within_ms must not exceed {BLOCK_MS}")

    def write(read: DataFrame, batch_id: int) -> None:
        spark = read.sparkSession
        batch = new_records(read, f"{state}/identities", batch_id)
        write_batch(decode_rejects(batch), rejects, batch_id)
        block = window_start(F.col("ct"), BLOCK_MS)
        readings = decode_readings(batch, distinct=False).select(*EVENT, is_a.alias("is_a"), block.alias("block"))
        (readings.withColumn("day", day_of(F.col("block"))).write.mode("overwrite").partitionBy("day")
         .parquet(f"{state}/readings/batch={batch_id}"))
        batch.unpersist()

        # A new reading can change matches that start up to the time bound before it.
        stored = spark.read.schema(READINGS).parquet(f"{state}/readings")
        starts = F.array(F.col("block"), window_start(earlier(F.col("ct"), F.lit(within_ms)), BLOCK_MS))
        changed = stored.filter(F.col("batch") == batch_id).select(F.explode(starts).alias("block")).distinct()
        write_batch(changed, f"{table}/blocks", batch_id)
        changed = spark.read.schema("block bigint").parquet(f"{table}/blocks/batch={batch_id}")
        needed = changed.select(F.explode(F.array("block", later(F.col("block"), BLOCK_MS))).alias("block"))
        needed = needed.select(window_start(F.col("block"), BLOCK_MS).alias("block")).distinct()
        days = [r.day for r in needed.select(day_of(F.col("block")).alias("day")).distinct().collect()]

        near = stored.filter((F.col("batch") <= batch_id) & F.col("day").isin(days)).join(needed, "block", "left_semi")
        found = match_consecutive(near, EVENT, F.col("is_a"), min_a, within_ms)
        found = found.withColumn("block", window_start(F.col("first_ct"), BLOCK_MS)).join(changed, "block", "left_semi")
        write_batch(found, f"{table}/matches", batch_id)

    return _start(records, "consecutive_matches", checkpoint, write, available_now=available_now)


def matches(blocks: DataFrame, found: DataFrame) -> DataFrame:
    """The matches that hold now: for each block, those of the last batch that changed it."""
    newest = blocks.groupBy("block").agg(F.max("batch").alias("batch"))
    return found.join(newest, ["block", "batch"]).drop("block", "batch")
