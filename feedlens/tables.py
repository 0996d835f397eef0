"""Loading the stored input tables of the jobs.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. The folder is
always an argument, so the same jobs run over any copy of the tables.
"""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read: raw message records, text feeds and dimension files.
TABLES = (
    "reading_log", "wage_feed", "device_feed", "device_owners", "text_lines",
    "staff", "dept_notes", "code_notes", "temp_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table as a batch DataFrame, spread over the cores."""
    return spread(spark.read.parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """Redistribute an input that would leave most cores idle (a small or
    unsplittable file), so per-row parsing runs in parallel.

    Other inputs pass through: moving them costs more than the idle cores. So do
    all inputs of sessions that don't tell their partitions (Spark Connect).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        return df
    return df.repartition(cores) if 2 * scanned <= cores else df


def load_stream(spark: SparkSession, folder: str, name: str,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of its files (replay of a feed).

    A table stored as a folder of files streams that folder; a table stored
    as a single local file streams its parent folder filtered to that name.
    """
    import os
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
