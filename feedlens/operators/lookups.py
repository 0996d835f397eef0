"""Lookups with join semantics: dimension tables, lookup files, range rules.

Each lookup returns exactly one output row per input row (left joins against
a dimension reduced to one row per key). A dimension is replicated to every
task with ``broadcast`` only after its row count is proven small; beyond the
bound the same join runs as a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.running import Running, running

# Largest dimension, in rows, that is replicated to every task.
BROADCAST_MAX_ROWS = 1_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven within ``max_rows``, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df


def latest_per_key(df: DataFrame, key: str, values: list[str], order: str) -> DataFrame:
    """One row per ``key`` holding the ``values`` of its highest ``order`` row."""
    latest = F.max_by(F.struct(*values), F.col(order))
    return (df.groupBy(key).agg(latest.alias("_v"))
            .select(key, *[F.col(f"_v.{v}").alias(v) for v in values]))


def lookup(left: DataFrame, dim: DataFrame, key: str, value: str, default: str,
           left_key: str | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left lookup of ``value`` by ``key``; a miss (or a null key) gives ``default``.

    ``dim`` must hold at most one row per key (see ``latest_per_key``).
    """
    left_key = left_key or key
    d = dim.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    joined = left.join(bounded_broadcast(d, max_rows), left[left_key] == F.col("_lk"), "left")
    return joined.withColumn(value, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")


# Range lookups cut the integers into dyadic ranges: at level l, those that share
# all but their lowest l bits. A rule's range is the union of at most two ranges
# of each level, and a value lies in exactly one range of each level, so matching
# is a join by equality however many rules there are or how they overlap.
INLINE_RULES = 64  # so many rules are compared with each row directly
LEVELS = 33  # int values, moved to start at 0, and the bound after the last one
_LOWEST = -(1 << 31)


def _size(level: Column) -> Column:
    """Width of a dyadic range; quotients by it are exact in double."""
    return F.pow(F.lit(2), level).cast("bigint")


def _level_cells(rules: DataFrame) -> DataFrame:
    """The winning class of each dyadic range that some rule is made of."""
    low = F.col("min_temp").cast("bigint") - F.lit(_LOWEST)
    high = F.col("max_temp").cast("bigint") - F.lit(_LOWEST)

    def cells(level: Column) -> Column:
        size = _size(level)
        first, end = F.floor((low + size - 1) / size), F.floor(high / size)
        cell = [F.when((first < end) & (first % 2 == 1), first), F.when((first < end) & (end % 2 == 1), end - 1)]
        return F.transform(F.array_distinct(F.array_compact(F.array(*cell))),
                           lambda c: F.struct(level.alias("level"), c.alias("cell")))

    priority = F.struct(F.col("id").try_cast("decimal(38,0)").alias("number"), F.col("id").alias("id"))
    split = rules.filter(F.col("min_temp") < F.col("max_temp")).select(
        priority.alias("priority"), "classify",
        F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), cells))).alias("at"))
    return (split.groupBy("at.level", "at.cell")
            .agg(F.max(F.struct("priority", "classify")).alias("best")))


def classify_values(values: DataFrame, rules: DataFrame) -> DataFrame:
    """``value`` and ``classify`` of each distinct int in the column ``value`` that a
    rule ``(id, min_temp, max_temp, classify)`` matches.

    A rule matches ``min_temp <= value < max_temp``; on overlaps the highest integer
    id wins, and a rule with ``min_temp >= max_temp`` matches nothing.
    """
    moved = F.col("value").cast("bigint") - F.lit(_LOWEST)
    levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: F.struct(
        level.alias("level"), F.floor(moved / _size(level)).alias("cell")))
    asked = values.select("value").distinct().select("value", F.explode(levels).alias("at")).select("value", "at.*")
    return (asked.join(_level_cells(rules), ["level", "cell"])
            .groupBy("value").agg(F.max("best").alias("best")).select("value", "best.classify"))


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Disjoint intervals ``(lo, hi, classify)`` that say the same as the rules.

    The winning class changes only at the bounds of rules; each bound is
    classified and holds up to the next one.
    """
    valid = rules.filter(F.col("min_temp") < F.col("max_temp"))
    bounds = valid.select(F.explode(F.array("min_temp", "max_temp")).alias("value")).distinct()
    after = running(bounds, [], ["value"], [Running("hi", "min", F.col("value"))], inclusive=False, descending=True)
    return (after.join(classify_values(bounds, rules), "value")
            .select(F.col("value").alias("lo"), "hi", "classify"))


def classify_by_range(df: DataFrame, rules: DataFrame, value: str = "temp",
                      out: str = "classify", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Label each row with the class of the winning rule holding the int ``value``;
    null when no rule matches. Exactly one output row per input row.

    A few rules become one expression, in the order of their precedence. With more,
    a table's distinct values are classified once and joined by equality. A
    stream's values aren't known ahead, so its rows are compared with the rules'
    intervals, which must be few enough to send to every task.
    """
    number = F.col("id").try_cast("decimal(38,0)")
    first = rules.filter(F.col("min_temp") < F.col("max_temp")).orderBy(
        number.desc_nulls_last(), F.desc("id")).limit(INLINE_RULES + 1).collect()
    if len(first) <= INLINE_RULES:
        matched = F.when(F.lit(False), F.lit(None).cast("string"))
        for r in first:
            matched = matched.when((F.col(value) >= r.min_temp) & (F.col(value) < r.max_temp), F.lit(r.classify))
        return df.withColumn(out, matched)
    if df.isStreaming:
        intervals = rule_intervals(rules).select(
            F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("classify").alias("_cls"))
        if not fits(intervals, max_rows):
            raise ValueError(f"a stream can be classified by at most {max_rows} intervals")
        joined = df.join(F.broadcast(intervals), (F.col(value) >= F.col("_lo")) & (F.col(value) < F.col("_hi")), "left")
        return joined.withColumn(out, F.col("_cls")).drop("_lo", "_hi", "_cls")
    classes = classify_values(df.select(F.col(value).alias("value")), rules)
    classes = classes.select(F.col("value").alias("_value"), F.col("classify").alias("_cls"))
    return df.join(classes, F.col(value) == F.col("_value"), "left").withColumn(out, F.col("_cls")).drop("_value", "_cls")


def owner_of(episodes: DataFrame, owners: DataFrame, key: str = "device_id",
             max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach ``uid`` by device id (null when the device has no owner)."""
    o = owners.select(F.col(key).alias("_ok"), F.col("uid").alias("_uid"))
    joined = episodes.join(bounded_broadcast(o, max_rows), F.col(key) == F.col("_ok"), "left")
    return joined.withColumn("uid", F.col("_uid")).drop("_ok", "_uid")
