"""Exact top-k search by inner product, in three phases with a uniform threshold.

The dimensions are cut into LISTS groups. A vector's score for a query is the sum
of its partial scores, one in each group's score list.

1. Every block of vectors gathers the k best entries of each list. Their full
   scores give a cutoff for each query: the k-th best, which the answer can't
   fall below.
2. The cutoff goes with the query to all blocks. A vector that reaches the cutoff
   must have a partial score of at least cutoff / LISTS in some list, so the
   entries from there up are sufficient.
3. Entries whose lists can't add up to the cutoff are dropped, and the scores of
   the others are resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir

LISTS = 4
BLOCK_ROWS = 8192  # vectors in a block on average
QUERY_ROWS = 4096  # queries that meet a block at once on average
STRIP = 256  # queries scored at once inside a task

FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component x.

    Rows without an id, or whose vector is null, empty or holds a null or
    non-finite component, are left out.
    """
    usable = F.col("vec_id").isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    return vectors.filter(usable).select("vec_id", scaled.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have ``vec_id`` (long, not null) and ``vector`` (array of whole
    numbers as double; their products must stay below 2**53). A query's own row,
    told by its id, is no candidate. Shorter vectors count as padded with zeros.
    Returns query_id, rank (int, from 1), vec_id and score (long), ties to the
    smaller vec_id; fewer than ``k`` rows where there are fewer candidates.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n_queries, width = queries.count(), size.width or 1
    n_blocks, n_strips = -(-size.n // BLOCK_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1

    def blocks(rows: DataFrame, count: int, name: str, fields: list[str]) -> DataFrame:
        padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
        return (rows.withColumn("vector", padded)
                .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name))
                .agg(*[F.collect_list(f).alias(f"{name}_{f}") for f in fields]))

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))

    stored = blocks(vectors, n_blocks, "block", ["vec_id", "vector"]).checkpoint()

    def meet(asked: DataFrame, fields: list[str]) -> DataFrame:
        """Each block of vectors beside each block of queries."""
        strips = blocks(asked, n_strips, "strip", fields)
        left = stored.withColumn("strip", F.explode(numbers(n_strips)))
        right = strips.withColumn("block", F.explode(numbers(n_blocks)))
        return left.join(right, ["block", "strip"]).drop("block", "strip")

    gathered = meet(queries, ["vec_id", "vector"]).mapInArrow(_searcher(k, width, False), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (gathered.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
               .filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("cutoff")))
    asked = (queries.join(cutoffs, queries.vec_id == cutoffs.query_id, "left")
             .select("vec_id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff")))
    resolved = meet(asked, ["vec_id", "vector", "cutoff"]).mapInArrow(_searcher(k, width, True), FOUND)
    return (resolved.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(k: int, width: int, resolve: bool):
    """A task's work on pairs of blocks: gather local lists, or resolve scores."""
    groups = np.array_split(np.arange(width), min(LISTS, width))

    def matrix(column: pa.ListArray) -> np.ndarray:
        return column.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
                ids = pair["block_vec_id"].flatten().to_numpy()
                order = np.argsort(ids)
                ids, rows = ids[order], matrix(pair["block_vector"])[order]
                asked, wanted = pair["strip_vec_id"].flatten().to_numpy(), matrix(pair["strip_vector"])
                cutoffs = pair["strip_cutoff"].flatten().to_numpy() if resolve else None
                for at in range(0, len(asked), STRIP):
                    part = slice(at, at + STRIP)
                    lists = np.stack([wanted[part][:, g] @ rows[:, g].T for g in groups])
                    own = asked[part][:, None] == ids
                    if resolve:
                        q, v, scores = _resolve(lists, own, cutoffs[part][:, None])
                    else:
                        q, v, scores = _gather(lists, own, k)
                    q, v, scores = _best(q, v, scores, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked[part][q]), pa.array(ids[v]), pa.array(scores.astype(np.int64))],
                        names=["query_id", "vec_id", "score"])

    return run


def _gather(lists: np.ndarray, own: np.ndarray, k: int):
    """Full scores of the entries among the k + 1 best of any list."""
    chosen = np.zeros(own.shape, bool)
    depth = min(k + 1, own.shape[1])  # one more, as the query's own row may be among them
    for scores in lists:
        best = np.argpartition(-scores, depth - 1, axis=1)[:, :depth]
        np.put_along_axis(chosen, best, True, axis=1)
    q, v = np.nonzero(chosen & ~own)
    return q, v, lists[:, q, v].sum(0)


def _resolve(lists: np.ndarray, own: np.ndarray, cutoff: np.ndarray):
    """Scores of all entries that reach the cutoff."""
    cutoff = cutoff - 0.5  # scores are whole numbers: rounding can't hide one
    share = cutoff / len(lists)
    q, v = np.nonzero((lists >= share).any(0) & ~own)
    partial, least = lists[:, q, v], share[q, 0]
    highest = np.where(partial >= least, partial, least).sum(0)
    possible = highest >= cutoff[q, 0]
    q, v, scores = q[possible], v[possible], partial[:, possible].sum(0)
    enough = scores >= cutoff[q, 0]
    return q[enough], v[enough], scores[enough]


def _best(q: np.ndarray, v: np.ndarray, scores: np.ndarray, k: int):
    """At most k entries of each query: more of one block can't be in the answer.
    Vectors are in the order of their ids, so ties go to the smaller one."""
    order = np.lexsort((v, -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], scores[place < k]
