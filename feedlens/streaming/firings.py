"""Log of window results: the first when the watermark closes a window, then one for
each late row that is still accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import decode_wage_lines
from feedlens.operators.running import Running, running
from feedlens.operators.windows import window_start
from feedlens.sinks.outputs import write_batch
from feedlens.streaming.jobs import _previous_snapshot, _start

WINDOW = ["country", "begin"]
FIRING = [*WINDOW, "end", "firing", "fired_by", "max_salary", "total_count"]


def fire(rows: DataFrame, held: DataFrame | None, watermark: int | None, size_ms: int,
         lateness_ms: int) -> tuple[DataFrame, DataFrame]:
    """Firings caused by ``rows`` (``offset, country, ct, salary``) and the windows after them.

    ``held`` are the windows after the rows before, with ``firing`` as the number of
    their firings, and ``watermark`` is the largest event time among those rows.
    """
    rows = rows.withColumn("begin", window_start(F.col("ct"), size_ms))
    last = F.col("begin") + (size_ms - 1)
    seen = running(rows, [], ["offset"], [Running("_seen", "max", F.col("ct"))], inclusive=False)
    seen = seen.withColumn("_seen", F.greatest("_seen", F.lit(watermark).cast("bigint"))).checkpoint()
    late = F.coalesce(F.col("_seen") >= last, F.lit(False))

    in_time = seen.filter(~late).select(*WINDOW, "salary", F.lit(1).cast("bigint").alias("n"))
    fired_before = None
    if held is not None:
        in_time = in_time.unionAll(held.filter("firing = 0").select(*WINDOW, "max_salary", "total_count"))
        fired_before = held.filter("firing > 0").select(
            *WINDOW, F.lit(None).cast("bigint").alias("offset"), F.col("max_salary").alias("salary"),
            F.col("total_count").alias("n"), "firing", F.lit(False).alias("now"))
    waiting = in_time.groupBy(*WINDOW).agg(F.max("salary").alias("salary"), F.sum("n").alias("n"))

    # The row that closes a window is the first one with an event time at its last
    # millisecond or later: the least offset when going down from the largest time.
    ends = waiting.select(last.alias("time"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("offset")).distinct()
    times = rows.select(F.col("ct").alias("time"), F.lit(1).alias("kind"), "offset").unionAll(ends)
    closing = running(times, [], ["time", "kind", "offset"], [Running("closed_by", "min", F.col("offset"))], descending=True)
    closing = closing.filter("kind = 0").select(F.col("time").alias("last"), "closed_by")
    waiting = waiting.withColumn("last", last).join(closing, "last").drop("last").checkpoint()

    one = F.lit(1).cast("bigint").alias("firing")
    events = (waiting.filter("closed_by IS NOT NULL").select(*WINDOW, F.col("closed_by").alias("offset"), "salary", "n", one, F.lit(True).alias("now"))
              .unionAll(seen.filter(late & (last + lateness_ms > F.col("_seen")))
                        .select(*WINDOW, "offset", "salary", F.lit(1).cast("bigint"), one, F.lit(True))))
    if fired_before is not None:
        events = fired_before.unionAll(events)
    totals = running(events.withColumnRenamed("firing", "fired"), WINDOW, ["offset"], [
        Running("firing", "sum", F.col("fired")), Running("max_salary", "max", F.col("salary")),
        Running("total_count", "sum", F.col("n"))]).checkpoint()
    firings = totals.filter("now").withColumns({"end": F.col("begin") + size_ms, "fired_by": F.col("offset")}).select(*FIRING)
    after = (totals.groupBy(*WINDOW).agg(*[F.max(c).alias(c) for c in ("firing", "max_salary", "total_count")])
             .unionByName(waiting.filter("closed_by IS NULL").select(
                 *WINDOW, F.lit(0).cast("bigint").alias("firing"), F.col("salary").alias("max_salary"), F.col("n").alias("total_count"))))
    return firings, after


def run_window_firings(lines: DataFrame, table: str, state: str, rejects: str, checkpoint: str, size_ms: int = 10_000,
                       lateness_ms: int = 5_000, available_now: bool = False) -> StreamingQuery:
    """Wage job that logs every result of every window to ``table``.

    ``lines`` come in ascending offset from one micro-batch to the next. A window
    leaves the ``state`` once no row can be accepted in it any more, so the state holds
    the windows of a few seconds per country. Lines that don't parse go to ``rejects``.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = decode_wage_lines(batch, keep=("line",)).persist()
        write_batch(parsed.filter("reason IS NOT NULL").select("offset", "reason", "line"), rejects, batch_id)
        before = _previous_snapshot(spark, f"{state}/watermark", batch_id)
        watermark = before.first()[0] if before is not None else None
        rows = parsed.filter("reason IS NULL").select("offset", "country", "ct", "salary")
        firings, windows = fire(rows, _previous_snapshot(spark, f"{state}/windows", batch_id), watermark, size_ms, lateness_ms)
        write_batch(firings, table, batch_id)
        reached = rows.agg(F.greatest(F.max("ct"), F.lit(watermark).cast("bigint")).alias("watermark")).first()[0]
        write_batch(spark.createDataFrame([(reached,)], "watermark bigint"), f"{state}/watermark", batch_id)
        alive = F.col("begin") + (size_ms - 1 + lateness_ms) > F.lit(reached).cast("bigint")
        write_batch(windows.filter((F.col("firing") == 0) | alive), f"{state}/windows", batch_id)
        parsed.unpersist()

    return _start(lines, "window_firings", checkpoint, write, available_now=available_now)


def all_firings(spark: SparkSession, table: str, state: str, size_ms: int = 10_000) -> DataFrame:
    """The log of a feed that has ended: windows that never fired do so now."""
    log = spark.read.parquet(table)
    last = log.sparkSession.read.parquet(f"{state}/windows")
    last = last.join(F.broadcast(spark.read.parquet(f"{state}/watermark").agg(F.max("batch").alias("batch"))), "batch")
    open_windows = last.filter("firing = 0").withColumns({
        "end": F.col("begin") + size_ms, "firing": F.lit(1).cast("bigint"), "fired_by": F.lit(None).cast("bigint")})
    return log.select(*FIRING).unionAll(open_windows.select(*FIRING))
