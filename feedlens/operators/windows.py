"""Event-time windows, watermarks, lateness and window triggers.

Times are epoch milliseconds (``ct``). Windows are epoch-aligned and
half-open ``[begin, end)``; empty windows emit nothing. Batch forms compute
window bounds arithmetically; the streaming forms in ``feedlens.streaming``
use ``window``/``withWatermark`` with the same bounds. A bound beyond the range of
a bigint is given as the nearest bigint, so no event time stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.running import Running, order_bounds, running
from feedlens.session import checkpoint_dir

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
FIRST_MS, LAST_MS = -(1 << 63), (1 << 63) - 1


def later(time: Column, ms: int) -> Column:
    """``time + ms``, or the largest bigint."""
    return F.coalesce(F.try_add(time, F.lit(ms)), F.lit(LAST_MS))


def earlier(time: Column, ms: Column) -> Column:
    """``time - ms``, or the smallest bigint."""
    return F.coalesce(F.try_subtract(time, ms), F.lit(FIRST_MS))


def window_start(ct: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ct``."""
    return earlier(ct, F.pmod(ct, F.lit(size_ms)))


def window_starts(ct: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of all sliding windows holding ``ct``. A window that would begin before
    the smallest bigint is left out."""
    step = window_start(ct, slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(size_ms // slide_ms - 1)),
                         lambda k: F.try_subtract(step, k.cast("bigint") * F.lit(slide_ms)))
    return F.array_compact(starts)


def tumbling(df: DataFrame, keys: list[str], size_ms: int, aggs: list[Column],
             ct: str = "ct", begin: str = "begin", end: str = "end") -> DataFrame:
    """Aggregate per key and tumbling window; bounds as epoch ms."""
    start = window_start(F.col(ct), size_ms)
    return (df.withColumn(begin, start)
            .groupBy(*keys, begin).agg(*aggs)
            .withColumn(end, later(F.col(begin), size_ms)))


def sliding_count_max_mean(df: DataFrame, keys: list[str], size_ms: int, slide_ms: int,
                           value: str = "temp", ct: str = "ct") -> DataFrame:
    """Count, maximum and truncated mean of ``value`` per key and sliding window.

    Rows are first combined per (key, slide step), so each row is aggregated
    once; only the per-step partials are copied into the ``size/slide``
    windows that contain them.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    partial = (df.withColumn("_step", window_start(F.col(ct), slide_ms))
               .groupBy(*keys, "_step")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"),
                    F.max(value).alias("_m")))
    expanded = partial.withColumn("window_start", F.explode(window_starts(F.col("_step"), size_ms, slide_ms)))
    out = (expanded.groupBy(*keys, "window_start")
           .agg(F.sum("_n").alias("count"), F.max("_m").alias(f"max_{value}"),
                F.sum("_s").alias("_sum")))
    # Integral division truncates toward zero.
    return (out.withColumn("window_end", later(F.col("window_start"), size_ms))
            .withColumn(f"avg_{value}", F.expr("_sum div count"))
            .drop("_sum"))


def sessions(df: DataFrame, keys: list[str], gap_ms: int, value: str, ct: str = "ct",
             blocks: int | None = None) -> DataFrame:
    """Event-time sessions per key: a new session starts where the time since
    the key's previous row exceeds ``gap_ms`` (a gap of exactly ``gap_ms``
    stays in the session).

    One row per session: ``session_start`` (first ``ct``), ``session_end``
    (last ``ct`` plus the gap), the sum of ``value`` and the row count. Rows
    are first combined per (key, ct) and stored once in the checkpoint folder;
    session starts are then found with running aggregates per key, so a dominant
    key is spread over many tasks.
    """
    checkpoint_dir(df.sparkSession)
    points = df.groupBy(*keys, ct).agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n")).checkpoint()
    bounds = order_bounds(points, ct)
    prev = running(points, keys, [ct], [Running("_prev", "max", F.col(ct))],
                   inclusive=False, blocks=blocks, bounds=bounds)
    starts = prev.withColumn(
        "_start", F.col("_prev").isNull() | (F.col(ct) > later(F.col("_prev"), gap_ms)))
    numbered = running(starts, keys, [ct], [Running("_sid", "count", F.col("_start"))],
                       blocks=blocks, bounds=bounds)
    return (numbered.groupBy(*keys, "_sid")
            .agg(F.min(ct).alias("session_start"),
                 later(F.max(ct), gap_ms).alias("session_end"),
                 F.sum("_s").alias(f"{value}_sum"), F.sum("_n").alias("rows"))
            .drop("_sid"))


def watermark_before(df: DataFrame, order: list[str], ct: str = "ct",
                     lateness_ms: int = 0, out: str = "watermark",
                     blocks: int | None = None, bounds=None) -> DataFrame:
    """Watermark seen by each row: the largest ``ct`` among rows before it in
    arrival ``order``, minus ``lateness_ms``; null for the first row."""
    marked = running(df, [], order, [Running("_maxct", "max", F.col(ct))],
                     inclusive=False, blocks=blocks, bounds=bounds)
    return marked.withColumn(out, F.col("_maxct") - F.lit(lateness_ms)).drop("_maxct")


def drop_too_late(df: DataFrame, size_ms: int, allowed_lateness_ms: int,
                  ct: str = "ct", watermark: str = "watermark") -> DataFrame:
    """Keep rows whose window is still open for them: a row is dropped when
    ``window_end - 1 ms + allowed_lateness`` is at or below its watermark."""
    end = window_start(F.col(ct), size_ms) + F.lit(size_ms)
    closed = (end - F.lit(1) + F.lit(allowed_lateness_ms)) <= F.col(watermark)
    return df.filter(~F.coalesce(closed, F.lit(False)))


def count_windows(df: DataFrame, keys: list[str], order: list[str], n: int,
                  first_last: str = "ct", blocks: int | None = None, bounds=None) -> DataFrame:
    """Cut each key's rows, in ``order``, into consecutive groups of ``n``.

    One row per complete group: ``window_no`` (1-based), ``count`` and the
    ``first_last`` value of its first and last row. An incomplete tail emits
    nothing.
    """
    numbered = running(df, keys, order, [Running("_rn", "count", F.lit(True))], blocks=blocks,
                       bounds=bounds)
    grouped = numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / n).cast("bigint") + 1)
    ordering = F.struct(*[F.col(c) for c in order])
    out = (grouped.groupBy(*keys, "window_no")
           .agg(F.count(F.lit(1)).alias("count"),
                F.min_by(first_last, ordering).alias(f"first_{first_last}"),
                F.max_by(first_last, ordering).alias(f"last_{first_last}")))
    return out.filter(F.col("count") == n)


def count_triggered(df: DataFrame, keys: list[str], size_ms: int, order: list[str], n: int,
                    value: str = "temp", ct: str = "ct", blocks: int | None = None,
                    bounds=None) -> DataFrame:
    """Per key and tumbling window, in arrival ``order``: emit the cumulative
    count and maximum ``value`` each time the count reaches a multiple of ``n``."""
    staged = df.withColumn("window_start", window_start(F.col(ct), size_ms))
    traced = running(staged, [*keys, "window_start"], order,
                     [Running("count", "count", F.lit(True)),
                      Running(f"max_{value}", "max", F.col(value))], blocks=blocks,
                     bounds=bounds)
    return (traced.filter(F.col("count") % n == 0)
            .withColumn("window_end", later(F.col("window_start"), size_ms))
            .select(*keys, "window_start", "window_end", "count", f"max_{value}"))


def early_results(df: DataFrame, keys: list[str], size_ms: int, interval_ms: int,
                  offset_ms: int, value: str = "temp", ct: str = "ct") -> DataFrame:
    """Running maximum per key and tumbling window, emitted at every clock tick.

    Ticks are ``offset + k * interval`` on the event-time clock. Per key and
    window with rows, one row per tick strictly after the window's earliest
    ``ct`` and before its end, holding the maximum over rows with ``ct`` before
    the tick (unchanged values are emitted again), plus a final row at the
    window end. Rows are combined per tick first; each window expands into at
    most ``size / interval`` ticks, independent of its row count.
    """
    def next_tick(c: Column) -> Column:
        # First tick strictly after c.
        since_tick = F.pmod(F.pmod(c, F.lit(interval_ms)) - F.lit(offset_ms), F.lit(interval_ms))
        return F.coalesce(F.try_add(c, F.lit(interval_ms) - since_tick), F.lit(LAST_MS))

    staged = (df.withColumn("window_start", window_start(F.col(ct), size_ms))
              .withColumn("_tick", next_tick(F.col(ct))))
    per_tick = (staged.groupBy(*keys, "window_start", "_tick")
                .agg(F.max(value).alias("_m")))
    spans = (per_tick.groupBy(*keys, "window_start")
             .agg(F.min("_tick").alias("_first"), F.max("_m").alias("_all")))
    w_end = later(F.col("window_start"), size_ms)
    tick_seq = F.when(F.col("_first") < w_end,
                      F.sequence(F.col("_first"), w_end - F.lit(1), F.lit(interval_ms)))
    # Generated ticks are merged with the per-tick maxima (which sort first at
    # an equal tick) and one running maximum per window covers both; no join.
    ticks = spans.select(*keys, "window_start", F.explode(tick_seq).alias("_tick"),
                         F.lit(None).cast(per_tick.schema["_m"].dataType).alias("_m"),
                         F.lit(1).alias("_gen"))
    merged = per_tick.withColumn("_gen", F.lit(0)).unionByName(ticks)
    w = (Window.partitionBy(*keys, "window_start").orderBy("_tick", "_gen")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    early = (merged.withColumn("_run", F.max("_m").over(w))
             .filter(F.col("_gen") == 1)
             .select(*keys, "window_start", w_end.alias("window_end"), F.col("_tick").alias("emit_at"),
                     F.col("_run").alias(f"max_{value}"), F.lit(False).alias("is_final")))
    final = spans.select(*keys, "window_start", w_end.alias("window_end"),
                         w_end.alias("emit_at"), F.col("_all").alias(f"max_{value}"),
                         F.lit(True).alias("is_final"))
    return early.unionByName(final)
