"""File, console and message-topic outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV files in a folder."""
    df.write.mode(mode).option("header", "false").csv(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder ``batch=<id>``, replacing it.

    A replayed batch rewrites the same folder, so the table built from all
    batch folders holds each batch once.
    """
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch={batch_id}")


def print_rows(df: DataFrame, label: str, n: int = 20) -> None:
    """Print up to ``n`` labelled rows to standard output (a preview)."""
    for row in df.limit(n).collect():
        print(f"{label}> {row.asDict()}")


def publish(df: DataFrame, bootstrap_servers: str, topic: str, key: str = "key", value: str = "value",
            partition: str | None = "partition") -> None:
    """Publish keyed messages to a topic (Spark's Kafka sink).

    With ``partition`` set, each row goes to that topic partition.
    """
    cols = [F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")]
    if partition:
        cols.append(F.col(partition).cast("int").alias("partition"))
    (df.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
