"""Running (prefix) aggregates over an explicit order, without hot partitions.

A running aggregate over ``Window.partitionBy(key).orderBy(order)`` puts all
rows of a key in one task; with a key holding a third of the rows, or no key at
all, that task holds a third of the data or all of it. Here the order is cut
into contiguous blocks (ranges of the leading order value between approximate
quantiles, a pure function of each row), and each value is the combination of

* the exclusive prefix over earlier blocks, computed from one summary row per
  (key, block) - at most the block count per key, and
* the running value within the row's own (key, block), a window whose size is
  bounded by the block size.

Supported aggregates are associative: ``sum``, ``count``, ``min``, ``max``,
``first`` (first non-null value in order) and ``last`` (last non-null value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import default_blocks

BLOCK = "_block"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr``, written to ``name``."""

    name: str
    kind: str
    expr: Column


def _in_window(kind: str, c: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "first":
        return F.first(c, ignorenulls=True).over(w)
    if kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _block_total(kind: str, c: Column, order: list[Column]) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    ordering = F.struct(*order)
    if kind == "first":
        return F.min_by(c, F.when(c.isNotNull(), ordering))
    if kind == "last":
        return F.max_by(c, F.when(c.isNotNull(), ordering))
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "min":
        return F.least(before, within)
    if kind == "max":
        return F.greatest(before, within)
    if kind == "first":
        return F.coalesce(before, within)
    if kind == "last":
        return F.coalesce(within, before)
    raise ValueError(kind)


def _prepare(kind: str, expr: Column) -> Column:
    if kind == "count":
        return F.when(expr, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return expr


def _order_columns(order: list[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c) for c in order]


# Blocks per shuffle partition: finer blocks keep a burst of close order
# values from making one block large.
BLOCKS_PER_PARTITION = 16

# Approximate quantiles of the leading order value that anchor the blocks.
KNOTS = 64

# Relative accuracy of those quantiles is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _leading_value(df: DataFrame, order: list[str], descending: bool) -> Column:
    """The leading order column as a number that ascends with the order."""
    first = order[0]
    dtype = df.schema[first].dataType.typeName()
    value = F.unix_micros(F.col(first)) if dtype in ("timestamp", "timestamp_ntz") else F.col(first)
    value = value.cast("double")
    return -value if descending else value


def _knots_of(df: DataFrame, value: Column) -> list[float] | None:
    """Approximate quantiles 0, 1/KNOTS, ..., 1 of ``value`` (one small result)."""
    probs = [i / KNOTS for i in range(KNOTS + 1)]
    knots = df.agg(F.percentile_approx(value, probs, QUANTILE_ACCURACY)).first()[0]
    return None if not knots or knots[0] is None else [float(k) for k in knots]


def _block_of(value: Column, knots: list[float], n: int) -> Column:
    """Block of ``value``: the quantile interval it falls in, then equal-width
    sub-blocks inside that interval. Non-decreasing in ``value``."""
    intervals = len(knots) - 1
    per = max(1, n // intervals)
    block = F.lit(intervals * per - 1)                    # at or above the last knot
    for i in range(intervals - 1, -1, -1):
        lo, hi = knots[i], knots[i + 1]
        width = (hi - lo) / per
        if width > 0:
            sub = F.least(F.greatest(F.floor((value - F.lit(lo)) / F.lit(width)), F.lit(0)),
                          F.lit(per - 1))
        else:
            sub = F.lit(0)
        block = F.when(value < F.lit(hi), F.lit(i * per) + sub).otherwise(block)
    return block.cast("int")


def with_blocks(df: DataFrame, order: list[str], blocks: int | None = None,
                descending: bool = False, bounds: list[float] | None = None) -> DataFrame:
    """Tag each row with the block of the order it falls in.

    Blocks follow approximate quantiles of the leading order value (one small
    aggregate brought to the driver): each of the ``KNOTS`` quantile intervals
    is cut into equal-width sub-blocks. An outlying value lands in an end
    block instead of stretching every block, and dense stretches of the order
    get as many blocks as sparse ones. The block is a pure function of the
    row, so it is the same however often, and on whichever executor, the input
    is recomputed.

    ``bounds`` may give the quantile knots (ascending numbers, e.g. from
    ``order_bounds`` over a cheaper superset of the rows) to skip the
    aggregate; values outside them fall into the end blocks.
    """
    n = (blocks or default_blocks(df.sparkSession)) * BLOCKS_PER_PARTITION
    value = _leading_value(df, order, descending)
    if bounds is not None:
        knots = sorted(-k for k in bounds) if descending else list(bounds)
    else:
        knots = _knots_of(df, value)
    if not knots:
        return df.withColumn(BLOCK, F.lit(0))
    if len(knots) == 1:
        knots = [knots[0], knots[0]]
    block = _block_of(value, knots, n)
    # Null order values sort first ascending and last descending.
    last = (len(knots) - 1) * max(1, n // (len(knots) - 1)) - 1
    block = F.when(value.isNull(), F.lit(last if descending else 0)).otherwise(block)
    return df.withColumn(BLOCK, block)


def order_bounds(df: DataFrame, column: str) -> list[float] | None:
    """Quantile knots of an order column as ascending numbers, for ``bounds``.

    Over a stored table this reads a single column, far cheaper than the
    decoded frame the running values are computed on.
    """
    return _knots_of(df, _leading_value(df, [column], False))


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
            inclusive: bool = True, blocks: int | None = None,
            descending: bool = False, bounds: list[float] | None = None) -> DataFrame:
    """Add one column per running aggregate, per key in ``order``.

    ``inclusive`` counts the current row; otherwise only rows before it.
    Null keys form a group of their own. ``order`` lists column names, taken
    ascending (or all descending with ``descending``); it must be a total
    order (unique per row) for results to be deterministic. ``first`` and
    ``last`` need an ascending order.
    """
    staged = with_blocks(df, order, blocks, descending, bounds)
    prepared = [(a, _prepare(a.kind, a.expr)) for a in aggs]
    order_cols = _order_columns(order, descending)

    upper = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys, BLOCK).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, upper))
    within = staged.select(
        "*", *[_in_window(a.kind, e, w_in).alias(f"_w_{a.name}") for a, e in prepared])

    totals = staged.groupBy(*keys, BLOCK).agg(
        *[_block_total(a.kind, e, order_cols).alias(f"_t_{a.name}") for a, e in prepared])
    w_prev = (Window.partitionBy(*keys).orderBy(BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(BLOCK).alias("_k_block"),
        *[_in_window("sum" if a.kind == "count" else a.kind, F.col(f"_t_{a.name}"), w_prev)
          .alias(f"_p_{a.name}") for a, _ in prepared])

    cond = [within[k].eqNullSafe(before[f"_k_{k}"]) for k in keys]
    cond.append(within[BLOCK] == before["_k_block"])
    joined = within.join(before, on=cond, how="left")
    out = joined.select(
        *[within[c] for c in df.columns],
        *[_combine(a.kind, F.col(f"_p_{a.name}"), F.col(f"_w_{a.name}")).alias(a.name)
          for a, _ in prepared])
    return out


MARKER = "_is_marker"


def first_occurrence_count(df: DataFrame, keys: list[str], item: list[str], order: list[str],
                           name: str = "distinct_so_far", extra: list[Running] = (),
                           blocks: int | None = None,
                           bounds: list[float] | None = None) -> DataFrame:
    """Running exact count of distinct ``item`` values per key, in ``order``.

    The first occurrence of each (key, item) is found by an aggregation
    (partial, so a hot item costs nothing extra); marker rows for those first
    occurrences are merged into the data stream and counted by ``running``.
    No join back to the data is needed.

    ``extra`` running aggregates are computed in the same pass. Marker rows
    take part in them with every non-key, non-order column null and
    ``MARKER`` = 1, so counts of data rows should sum ``1 - MARKER``.
    """
    tie = MARKER
    firsts = (df.groupBy(*keys, *item)
              .agg(F.min(F.struct(*order)).alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order]))
    data_cols = [c for c in df.columns]
    markers = firsts.select(
        *[F.col(c) if c in keys or c in order else F.lit(None).cast(df.schema[c].dataType).alias(c)
          for c in data_cols],
        F.lit(1).alias(tie))
    data = df.select(*data_cols, F.lit(0).alias(tie))
    # A marker shares the order of the row it marks and sorts just before it
    # (rank -1 before 0), so the count at that row includes it.
    merged = data.unionByName(markers).withColumn("_rank", -F.col(tie))
    counted = running(merged, keys, [*order, "_rank"],
                      [Running(name, "sum", F.col(tie).cast("bigint")), *extra], blocks=blocks,
                      bounds=bounds)
    return counted.filter(F.col(tie) == 0).drop(tie, "_rank")
