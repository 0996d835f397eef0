"""Bounded tables from records held by the driver program, and socket streams."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_records(spark: SparkSession, records: Iterable, schema: str) -> DataFrame:
    """A bounded table from in-memory records with a declared schema."""
    return spark.createDataFrame(list(records), schema)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket as a stream of ``line`` rows.

    A socket keeps no history, so a restarted query cannot replay it; use a
    replayable source where recovery matters.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load().withColumnRenamed("value", "line"))
