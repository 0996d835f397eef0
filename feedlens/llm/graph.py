"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table below the shared checkpoint folder. Like a checkpoint it cuts the
    lineage, but columns of ids and hashes take a fraction of the space."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _towards_least(edges: DataFrame, keep_all: bool) -> DataFrame:
    """Hang the neighbours of each node ``u`` on the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    joined = edges.join(least.withColumn("least", F.least("u", "least")), "u")
    if keep_all:
        return joined.select(F.col("v").alias("u"), F.col("least").alias("v"))
    return joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node
    that isn't a root itself.

    ``edges`` has columns ``u`` and ``v``. Two steps alternate until nothing
    changes: each node hangs its larger neighbours on its least neighbour, then
    all its smaller ones. That takes a number of rounds that grows with the
    logarithm of the size, keeps no node's neighbours together in memory, and writes
    each round to the shared checkpoint folder.
    """
    down = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    down, before = written(down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return down.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = down.union(down.select("v", "u"))
        large = _towards_least(both, keep_all=False).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("least").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
        down = written(small.select("e.*").filter("u != v").distinct())
