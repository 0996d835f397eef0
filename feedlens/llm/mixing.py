"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import quoted
from feedlens.operators.lookups import bounded_broadcast
from feedlens.session import checkpoint_dir

# Largest mean that one draw is made for. A larger one is a sum of draws, so its table of
# probabilities stays short.
MOST_AT_ONCE = 64.0

# Largest table of sources that is sent to every task; with more sources the
# rates are joined through a shuffle.
BROADCAST_SOURCES = 20_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     exponent: float = 0.5, source: str = "source",
                     text: str = "text") -> DataFrame:
    """Mean number of times that each source's documents are to be repeated:
    columns ``source``, ``size`` and ``rate``.

    A source's size is its characters plus one for each document. The output is
    to be as large as the input, and ``weights`` give each source's share of it
    (a source that they don't name gets none). Without weights the shares follow
    ``size ** exponent``, which lifts small sources. Null is a source of its own.
    """
    sizes = docs.groupBy(quoted(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(quoted(text)), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(exponent))
    else:
        named = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
        wanted = F.coalesce(F.create_map(*named)[F.col("source")], F.lit(0.0)) if named else F.lit(0.0)
    checkpoint_dir(docs.sparkSession)
    sizes = sizes.withColumn("wanted", wanted).checkpoint()
    total = sizes.agg(F.sum("size").alias("size"), F.sum("wanted").alias("wanted")).first()
    rate = F.col("wanted") / (total.wanted or 1.0) * (total.size or 0.0) / F.col("size")
    return sizes.select("source", "size", rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as an array, long enough
    that what lies beyond is below the resolution of a draw."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")

    def step(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"),
                        F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + F.exp(log))).alias("steps"))

    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), first, step, lambda acc: acc["steps"]))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                exponent: float = 0.5, seed: int = 17, key: str = "doc_id",
                source: str = "source", text: str = "text", copy: str = "copy") -> DataFrame:
    """Repeat each document a Poisson number of times and shuffle all copies.

    The number of copies inverts the Poisson distribution whose mean is the
    source's rate (``repetition_rates``) at a uniform draw hashed from ``seed``,
    the key and, where that is null, the text. A rate over MOST_AT_ONCE is cut into equal
    parts with a draw each. So a rerun, or a task repeated
    after a lost executor, makes the same copies. The rows come back in an order
    drawn from the same hashes over the whole output.

    Returns the columns of ``docs`` and ``copy`` (int, from 1), which replaces a
    column of that name. Rows with equal keys share their draw. Documents without
    text count as one character; an empty table gives an empty table.
    """
    rates = repetition_rates(docs, weights, exponent, source, text)
    parts = F.greatest(F.ceil(F.col("rate") / MOST_AT_ONCE), F.lit(1)).cast("int")
    rates = bounded_broadcast(rates.select(F.col("source").alias("to"), parts.alias("parts"),
                                           poisson_steps(F.col("rate") / parts).alias("steps")), BROADCAST_SOURCES)
    kept = [quoted(c) for c in docs.columns if c.lower() != copy.lower()]
    identity = F.xxhash64(F.lit(seed), quoted(key), F.when(quoted(key).isNull(), quoted(text)))
    rows = docs.select(F.struct(*kept).alias("row"), quoted(source).alias("from"), identity.alias("identity"))

    def drawn(identity: Column) -> Column:
        draw = F.shiftrightunsigned(identity, 11) / F.lit(float(1 << 53))
        return F.size(F.filter("steps", lambda p: p <= draw))

    several = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, i: n + drawn(F.xxhash64("identity", i)))
    copies = F.when(F.col("parts") == 1, drawn(F.col("identity"))).otherwise(several)
    placed = (rows.join(rates, F.col("from").eqNullSafe(F.col("to")))
              .withColumn("copies", F.when(F.col("steps").isNull(), 0).otherwise(copies))
              .filter("copies > 0")
              .select("row", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .withColumn("place", F.xxhash64("identity", "copy")))
    return (placed.repartition("place").sortWithinPartitions("place", "identity", "copy")
            .select("row.*", F.col("copy").alias(copy)))
