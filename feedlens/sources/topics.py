"""Message-topic records: live subscriptions and stored record logs.

Both give the same columns: ``topic, partition, offset, key, value,
timestamp`` (key and value binary), so every decoder works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.tables import load, load_stream

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: list[str],
              starting_offsets: str = "earliest", streaming: bool = True,
              options: dict[str, str] | None = None) -> DataFrame:
    """Read topics from a message broker, from the earliest offset by default.

    Needs the Spark Kafka connector on the classpath. A batch read covers the
    offsets present now; a stream keeps reading and records its position in
    the query checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def record_log(spark: SparkSession, folder: str, name: str = "reading_log",
               streaming: bool = False, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stored records with the broker's column layout, as a batch or a replayable stream."""
    if streaming:
        return load_stream(spark, folder, name, max_bytes_per_trigger).select(*RECORD_COLUMNS)
    return load(spark, folder, name).select(*RECORD_COLUMNS)
