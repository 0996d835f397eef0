"""Sequence patterns and stateful detection over ordered rows.

Episodes are traced by running aggregates (``feedlens.operators.running``). Matches
have a time bound, so they are sought in blocks of time a few times as long: no key,
however hot, and no unkeyed pattern lands in a single task, and what is shuffled
grows with the rows, not with the matches. Each match is one summary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.running import Running, running

# Reading at the device baseline; above it is abnormal, below it a dip.
BASELINE = 220

# Number before a reading's; nothing comes before the smallest int, so that stays.
FIRST_DT = -(1 << 31)


def number_before(dt: Column) -> Column:
    return F.greatest(dt, F.lit(FIRST_DT + 1)) - F.lit(1)


def episode_trace(rows: DataFrame, key: str = "device_id", order: str = "seq",
                  dt: str = "dt", reading: str = "reading", baseline: int = BASELINE,
                  blocks: int | None = None, bounds=None) -> DataFrame:
    """Trace abnormal episodes row by row, per ``key`` in ``order``.

    A reading above ``baseline`` adds 1 to the count (starting an episode at
    its ``dt`` when the count was 0); a reading equal to ``baseline`` with a
    positive count closes the episode, showing its count, ``start_dt`` and
    ``stop_dt = dt - 1`` (the smallest int if ``dt`` is that), then the count returns to
    0; anything else leaves the state as it is. Adds ``count``, ``start_dt`` and ``stop_dt``.

    Segments between baseline readings are numbered by a running count, and the
    state inside a segment is a running count and first high ``dt``.
    """
    is_base = F.col(reading) == baseline
    is_high = F.col(reading) > baseline
    seg = running(rows, [key], [order], [Running("_seg", "count", is_base)],
                  inclusive=False, blocks=blocks, bounds=bounds)
    state = running(seg, [key, "_seg"], [order],
                    [Running("_cnt", "count", is_high),
                     Running("_start", "first", F.when(is_high, F.col(dt)))], blocks=blocks,
                    bounds=bounds)
    count = F.col("_cnt").cast("int")
    closing = is_base & (count > 0)
    return (state
            .withColumn("count", count)
            .withColumn("start_dt", F.when(count > 0, F.col("_start")))
            .withColumn("stop_dt", F.when(closing, number_before(F.col(dt))))
            .drop("_seg", "_cnt", "_start"))


def closed_episodes(trace: DataFrame, order: str = "seq") -> DataFrame:
    """One row per closed episode of an ``episode_trace``: device, start,
    stop, duration (its count of high readings) and the closing row's order."""
    return (trace.filter(F.col("stop_dt").isNotNull())
            .select("device_id", "start_dt", "stop_dt", F.col("count").alias("duration"),
                    F.col(order).alias("close_seq")))


# Length of a block of time, in time bounds. Rows of each block's first bound are needed twice.
BOUNDS_PER_BLOCK = 4


def _in_blocks(df: DataFrame, ct: str, within_ms: int) -> DataFrame:
    """Each row in the ``_block`` of time that holds it, at ``_at`` ms from its start, and
    once more in the block before if it lies within the bound of that block's end.

    So a block has all rows that a match starting in it can reach. Blocks are numbered,
    as the start of the first one would lie before the smallest bigint.
    """
    size_ms = BOUNDS_PER_BLOCK * within_ms
    at = F.pmod(F.col(ct), F.lit(size_ms).cast("bigint"))
    block = F.expr(f"`{ct}` div {size_ms} - int(`{ct}` % {size_ms} < 0)")
    own = F.struct(block.alias("_block"), at.alias("_at"))
    before = F.struct((block - 1).alias("_block"), (at + size_ms).alias("_at"))
    return df.select("*", F.inline(F.when(at < within_ms, F.array(own, before)).otherwise(F.array(own))))


def _ahead(df: DataFrame, keys: list[str], order: list[str], within_ms: int) -> DataFrame:
    """Add ``_ahead``, the ascending ``_at`` of a row and those within the bound after it,
    and ``_self``, the row's own place in that list: rows of equal time are all in it."""
    by_time = Window.partitionBy(*keys).orderBy("_at")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_at", *order))
    return df.withColumn("_place", place).select(
        "*", (F.col("_place") - F.rank().over(by_time) + 1).alias("_self"),
        F.collect_list("_at").over(by_time.rangeBetween(0, within_ms - 1)).alias("_ahead"))


def match_repeated(rows: DataFrame, key: str, order: list[str], hot: Column,
                   min_rows: int = 5, within_ms: int = 600_000, ct: str = "ct",
                   blocks: int | None = None) -> DataFrame:
    """Every run of ``min_rows`` or more ``hot`` rows of a key within a bound.

    Per ``key``, take the rows where ``hot`` holds, in ``order`` (which starts
    with ``ct``). A match is a start row and a length ``L >= min_rows`` such
    that the L hot rows from the start exist and the last one's ``ct`` minus
    the start's is under ``within_ms``; other rows in between do not matter and
    every overlapping match counts. One row per match: the key, the start's
    ``order`` columns prefixed ``start_``, ``n_rows``, ``first_ct``, ``last_ct``.
    ``blocks`` is the number of tasks that the rows are dealt to, by default the session's.
    """
    hot_rows = _in_blocks(rows.filter(hot).select(key, *dict.fromkeys([ct, *order])), ct, within_ms)
    keys = [key, "_block"]
    hot_rows = hot_rows.repartition(blocks, *keys) if blocks else hot_rows
    starts = _ahead(hot_rows, keys, order, within_ms).filter(F.col("_at") < BOUNDS_PER_BLOCK * within_ms)
    first = F.col("_self") + (min_rows - 1)
    found = starts.filter(first <= F.size("_ahead")).select(
        "*", F.posexplode(F.slice("_ahead", first, F.size("_ahead"))).alias("_more", "_last"))
    return found.select(key, *[F.col(c).alias(f"start_{c}") for c in order if c != ct],
                        (F.col("_more") + min_rows).alias("n_rows"), F.col(ct).alias("first_ct"),
                        (F.col(ct) + (F.col("_last") - F.col("_at"))).alias("last_ct"))


def match_consecutive(rows: DataFrame, order: list[str], is_a: Column, min_a: int = 2,
                      within_ms: int = 180_000, ct: str = "ct",
                      blocks: int | None = None) -> DataFrame:
    """Every run of at least ``min_a`` adjacent A rows followed by one more row.

    Over all rows in ``order`` (which starts with ``ct``): a match is a start
    position i and length ``L >= min_a`` such that rows i .. i+L-1 are A rows,
    row i+L exists (A or not) and its ``ct`` minus row i's is under
    ``within_ms``. Every overlapping match counts. One row per match: the
    start's ``order`` columns prefixed ``start_``, ``n_a``, ``first_ct`` and
    ``b_ct`` (the ``ct`` of row i+L). ``blocks`` is as in ``match_repeated``.
    """
    base = rows.withColumn("_a", F.coalesce(is_a, F.lit(False))).select(*dict.fromkeys([ct, *order]), "_a")
    base = _in_blocks(base, ct, within_ms)
    base = base.repartition(blocks, "_block") if blocks else base
    # A run is numbered by the other rows before it, and the one that ends it belongs to it.
    ordered = Window.partitionBy("_block").orderBy("_at", *order)
    runs = base.select("*", F.coalesce(F.lag("_a").over(ordered), F.lit(False)).alias("_follows"),
                       F.count_if(~F.col("_a")).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_run"))
    runs = runs.filter(F.col("_a") | F.col("_follows"))
    starts = _ahead(runs, ["_block", "_run"], order, within_ms).filter(F.col("_a") & (F.col("_at") < BOUNDS_PER_BLOCK * within_ms))
    first = F.col("_self") + min_a
    found = starts.filter(first <= F.size("_ahead")).select(
        "*", F.posexplode(F.slice("_ahead", first, F.size("_ahead"))).alias("_more", "_b"))
    return found.select(*[F.col(c).alias(f"start_{c}") for c in order if c != ct],
                        (F.col("_more") + min_a).alias("n_a"), F.col(ct).alias("first_ct"),
                        (F.col(ct) + (F.col("_b") - F.col("_at"))).alias("b_ct"))
