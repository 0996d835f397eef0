"""Upserts into key-value stores and search indexes.

Writes go through a client made by a caller-supplied factory, once per
partition, in bulk. Every write is an upsert under a deterministic key, so
re-running a batch (after a task or executor failure, or a streaming replay)
leaves the store as it was.

``TableStore`` keeps a store as Parquet on a shared file system: Spark commits each write as
a whole and pushes filters into reads. For other stores, pass a function that makes a
client (see ``KeyValueClient``).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sinks.outputs import write_batch


class KeyValueClient(Protocol):
    """What a store client offers the writers."""

    def upsert(self, items: list[tuple[str, str, list]], version: int, part: int) -> None:
        """Write (key, value, order) items. A value gives way to one of the same
        or a higher order; of equal orders the later version wins."""

    def add_members(self, hash_name: str, fields: list[str], version: int, part: int) -> None: ...

    def close(self) -> None: ...


class TableStore:
    """A store kept as Parquet folders, one for each write version, on a file
    system that all executors share. Spark itself writes and reads it."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def values(self, spark: SparkSession) -> DataFrame:
        """Current content, ``k`` and ``v``: the highest order wins, then the
        later version."""
        rows = spark.read.parquet(f"{self.path}/values")
        order = sorted((c for c in rows.columns if c.startswith("o")), key=lambda c: int(c[1:]))
        return rows.groupBy("k").agg(F.max_by("v", F.struct(*order, "batch")).alias("v"))

    def members(self, spark: SparkSession, hash_name: str) -> DataFrame:
        """Current fields ``f`` of one hash."""
        rows = spark.read.parquet(f"{self.path}/members")
        return rows.filter(F.col("h") == hash_name).select("f").distinct()


def upsert_values(df: DataFrame, key: str, value: str, factory: Callable[[], KeyValueClient] | TableStore,
                  version: int = 0, order: list[str] | None = None) -> None:
    """Upsert ``(key, value)`` rows in bulk, one client per partition. The columns
    ``order`` say which value of a key is to win, whenever they are written.

    Within the frame a key must occur once (reduce first, e.g. with
    ``max_by``), so the order of writes inside a version does not matter.
    """
    pairs = df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v"),
                      *[F.col(c).alias(f"o{i}") for i, c in enumerate(order or [])])

    if isinstance(factory, TableStore):
        write_batch(pairs, f"{factory.path}/values", version)
        return

    def write(rows):
        items = [(r[0], r[1], list(r[2:])) for r in rows]
        if items:
            client = factory()
            try:
                client.upsert(items, version, TaskContext.get().partitionId())
            finally:
                client.close()

    pairs.foreachPartition(write)


def add_to_hash(df: DataFrame, hash_name: str, field: str, factory: Callable[[], KeyValueClient] | TableStore,
                version: int = 0) -> None:
    """Add each distinct ``field`` value as a member of one hash (a set)."""
    fields = df.select(F.col(field).cast("string").alias("f")).distinct()

    if isinstance(factory, TableStore):
        write_batch(fields.withColumn("h", F.lit(hash_name)), f"{factory.path}/members", version)
        return

    def write(rows):
        items = [r.f for r in rows]
        if items:
            client = factory()
            try:
                client.add_members(hash_name, items, version, TaskContext.get().partitionId())
            finally:
                client.close()

    fields.foreachPartition(write)


def index_documents(df: DataFrame, doc_id: str, factory: Callable[[], KeyValueClient] | TableStore,
                    version: int = 0, fields: list[str] | None = None,
                    order: list[str] | None = None) -> None:
    """Bulk upsert documents into a search index under ``doc_id``.

    The document body is the JSON of ``fields`` (all other columns by
    default); an existing document with the same id is replaced, unless ``order``
    says that it is the later one (see ``upsert_values``).
    """
    fields = fields or [c for c in df.columns if c != doc_id]
    docs = df.select(F.col(doc_id).alias("_id"),
                     F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("_doc"),
                     *(order or []))
    upsert_values(docs, "_id", "_doc", factory, version, order)
