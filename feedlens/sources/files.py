"""Line-oriented text files, as batch tables or streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.running import Running, running


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` row per line of the text files under ``path``, with the
    ``file`` it came from. Files are split across tasks like any text input;
    feeds that need line positions carry them as a column of their own."""
    return spark.read.text(path).select(F.input_file_name().alias("file"),
                                        F.col("value").alias("line"))


def numbered_lines(spark: SparkSession, path: str, number: str = "seq") -> DataFrame:
    """The lines of one text file, numbered from 1 in file order.

    The order is that of the blocks that tasks read and of the lines within each,
    so a large file is still read and numbered in parallel.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"))
    return running(lines, [], ["block", "place"], [Running(number, "count", F.lit(True))]).select(number, "line")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they appear under ``path``, one row per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).withColumnRenamed("value", "line")
