"""Reading key-value stores as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sinks.stores import TableStore


def read_hash(spark: SparkSession, path: str, hash_name: str) -> DataFrame:
    """Each ``field`` of one hash of the table store at ``path``; their number is the hash's size."""
    return TableStore(path).members(spark, hash_name).select(F.col("f").alias("field"))
