"""Partition placement of readings: by visitor, round-robin, rescaled,
gathered, and by temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import aggregates as A
from feedlens.operators import partitioning as D
from feedlens.plans.common import ARRIVAL, arrival_bounds, readings
from feedlens.session import default_blocks

ID = ["topic", "partition", "offset"]


def repartition_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Readings hash-partitioned by name over 8 partitions."""
    r = readings(spark, tables, extra=()).select(*ID, "name")
    return D.by_key(r, 8, "name")


def rebalance(spark: SparkSession, tables: str) -> DataFrame:
    """Readings dealt round-robin over 8 partitions in arrival order."""
    r = readings(spark, tables).select(*ARRIVAL)
    return D.round_robin(r, 8, ARRIVAL, bounds=arrival_bounds(spark, tables)).select(*ID, "part")


def rescale(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Readings rescaled to ``n`` partitions (2 by default).

    The readings are spread over the session's shuffle partitions first, so the work
    of decoding them doesn't shrink with ``n``.
    """
    wide = default_blocks(spark)
    r = readings(spark, tables, extra=()).select(*ID).repartition(wide)
    return D.rescale(r, n, partitions=wide).select(*ID, "part")


def gather(spark: SparkSession, tables: str) -> DataFrame:
    """The age-band traffic result gathered into one partition."""
    return D.gather(A.traffic_by_band(readings(spark, tables, extra=())))


def partition_custom(spark: SparkSession, tables: str) -> DataFrame:
    """Readings sent to partition ``temp mod 4`` (non-negative)."""
    r = readings(spark, tables, extra=()).select(*ID, "temp")
    return D.by_number(r, 4, F.col("temp"))
