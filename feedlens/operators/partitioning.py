"""Partitioning as a user sets it: by key, round-robin, random, rescaled,
gathered, or by an explicit partition number. Each function adds ``part``,
the index of the partition holding the row after the redistribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.running import Running, running

PART = "part"


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share a partition."""
    return _tag(df.repartition(n, *keys))


def round_robin(df: DataFrame, n: int, order: list[str], bounds=None) -> DataFrame:
    """Deal rows over ``n`` partitions in ``order``, so partition sizes differ
    by at most one whatever the input layout."""
    numbered = running(df, [], order, [Running("_pos", "count", F.lit(True))], bounds=bounds)
    return _tag(numbered.repartitionById(n, F.pmod(F.col("_pos") - 1, F.lit(n)).cast("int"))
                .drop("_pos"))


def at_random(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Spread rows over ``n`` partitions at random (seeded)."""
    return _tag(df.repartition(n, F.rand(seed)))


def rescale(df: DataFrame, n: int, partitions: int) -> DataFrame:
    """Shrink from ``partitions`` to ``n`` by merging neighbours (no shuffle), or
    grow to ``n`` by redistributing."""
    # coalesce never adds partitions, so only an input with fewer needs moving.
    return _tag(df.coalesce(n) if n < partitions else df.repartition(n))


def gather(df: DataFrame) -> DataFrame:
    """Send every row of a small result to one partition."""
    return _tag(df.repartition(1))


def by_number(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Send each row to partition ``pmod(target, n)``."""
    return _tag(df.repartitionById(n, F.pmod(target, F.lit(n)).cast("int")))
