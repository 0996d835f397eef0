"""A tamper-evident manifest: Merkle trees over the rows of a table.

Each row is a leaf. The leaves of a source, in order, form a tree in which 16
consecutive nodes become the digest of their concatenation; the roots of all sources
form one more such tree. A row's witness holds the digests that, beside its own,
lead to the root, so a row can be checked without any other.

Trees grow by appending. A node's witness begins when its run of siblings is
complete and is extended whenever a run above it is. Appending happens in aligned
blocks of 4,096 nodes, spread over all tasks; the roots of the blocks are then
appended as the next nodes, and what they learn about their siblings goes back down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.operators.lookups import bounded_broadcast
from feedlens.session import checkpoint_dir

FANOUT = 16

# Levels of a block that one task builds, which gives it 4,096 nodes.
BLOCK_LEVELS = 3

# Rows that a task sends back at once.
BATCH_ROWS = 4096

# Place among the siblings, and their digests without a gap, from the leaf's level up.
WITNESS = "array<struct<place: int, beside: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of the columns, each with its length in bytes, so that no two
    different rows have the same input; a null has a form of its own."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


class Node:
    """A digest in a growing tree; ``above`` is known once its run is complete."""

    __slots__ = ("digest", "place", "beside", "above")

    def __init__(self, digest: str):
        self.digest, self.above = digest, None

    def witness(self) -> Iterator[dict]:
        node = self
        while node.above:
            yield {"place": node.place, "beside": node.beside}
            node = node.above


class Tree:
    """An aligned block that nodes are appended to, from left to right."""

    def __init__(self, levels: int):
        self.open: list[list[Node]] = [[] for _ in range(levels + 1)]

    def append(self, node: Node, level: int = 0) -> None:
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT and level + 1 < len(self.open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = "".join(n.digest for n in run)
        parent = Node(sha256(digests.encode()).hexdigest())
        width = len(run[0].digest)
        for i, node in enumerate(run):
            node.place, node.above = i, parent
            node.beside = digests[:i * width] + digests[(i + 1) * width:]
        self.append(parent, level + 1)

    def root(self, alone: bool) -> Node:
        """Complete what is open. A block that is ``alone`` in its tree ends at its
        first single node; others reach the level at which blocks meet."""
        for level in range(len(self.open) - 1):
            if alone and sum(map(len, self.open)) == 1:
                break
            if self.open[level]:
                self._complete(level)
        return next(run[0] for run in reversed(self.open) if run)


def in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each row's ``position`` (from 0) in its ``tree``. A tree of any size is
    spread over tasks: each numbers a range, after the rows in the ranges before."""
    by = [F.col(tree), *map(F.col, order)]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).checkpoint()
    rows = rows.withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", 33))
    ranges = rows.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_of")).agg(
        F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.expr("coalesce(sum(_n) OVER (PARTITION BY _tree ORDER BY _of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    ranges = bounded_broadcast(ranges.select("_tree", "_of", (before - F.col("_first")).alias("_shift")))
    joined = rows.join(ranges, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_of")))
    return joined.withColumn("position", F.col("_id") + F.col("_shift")).drop("_id", "_range", "_tree", "_of", "_shift")


def _block(levels: int) -> Column:
    return F.expr(f"position div {FANOUT ** levels}")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """The nodes of each block together and in order."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """Append the nodes (``tree, position, digest``) to their blocks; the roots are
    nodes again."""
    schema = nodes.select("tree", "position", "digest").schema

    def run(batches):
        made = []
        for (tree, block), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            grown = Tree(levels)
            for row in rows:
                grown.append(Node(row[3]))
            made.append((tree, block, grown.root(alone=block == 0).digest))
            if len(made) >= BATCH_ROWS:
                yield _batch(made, schema)
                made = []
        yield _batch(made, schema)

    block = _block(levels).alias("block")
    return _in_blocks(nodes.select("tree", block, "position", "digest")).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    types = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)


def grow(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, those of the blocks' blocks and so on;
    the last table has one root for each tree."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].filter("position > 0").isEmpty():
        levels.append(block_roots(levels[-1], block_levels).checkpoint())
    return levels


def extend_witnesses(nodes: DataFrame, roots: DataFrame, levels: int) -> DataFrame:
    """Add to ``nodes`` their ``witness`` and ``subroot``.

    ``roots`` are the blocks' roots with theirs, which come first in each block.
    """
    row = F.struct(*[c for c in nodes.columns if c not in ("tree", "position")])
    below = nodes.select("tree", _block(levels).alias("block"), "position", row.alias("row"),
                         F.lit(None).cast(WITNESS).alias("witness"), F.lit(None).cast("string").alias("subroot"))
    heads = roots.select("tree", F.col("position").alias("block"), F.lit(-1).cast("bigint").alias("position"),
                         F.lit(None).cast(below.schema["row"].dataType).alias("row"), "witness", "subroot")
    schema = below.select("tree", "position", "row", "witness", "subroot").schema

    def run(batches):
        made = []
        for (tree, block), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            *_, above, subroot = next(rows)
            grown, leaves = Tree(levels), []
            for _, _, position, row, _, _ in rows:
                leaves.append((position, row, Node(row["digest"])))
                grown.append(leaves[-1][2])
            grown.root(alone=block == 0)
            made += [(tree, position, row, [*leaf.witness(), *above], subroot) for position, row, leaf in leaves]
            if len(made) >= BATCH_ROWS:
                yield _batch(made, schema)
                made = []
        yield _batch(made, schema)

    return _in_blocks(below.unionByName(heads)).mapInArrow(run, schema).select(
        "tree", "position", "row.*", "witness", "subroot")


def witnesses(leaves: DataFrame, source: str = "source", order: tuple[str, ...] = ("doc_id",),
              block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each leaf with its ``witness``, the ``subroot`` of its source and the ``root``.

    ``leaves`` has a ``digest`` and the named columns. The sources' trees are
    ordered by name, null first. Leaves that are equal in ``order`` are ordered by
    digest, so equal rows may lie anywhere. No leaves have no root.
    """
    checkpoint_dir(leaves.sparkSession)
    nodes = in_order(leaves.withColumn("tree", F.col(source)), "tree", [*order, "digest"])
    levels = grow(nodes, block_levels)
    subroots = levels.pop().select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    tops = grow(in_order(subroots, "tree", ["of"]), block_levels)
    top = tops.pop()
    root = top.first()
    found = top.select("tree", "position", F.array().cast(WITNESS).alias("witness"), F.lit(None).cast("string").alias("subroot"))
    for level in reversed(tops):
        found = extend_witnesses(level, found, block_levels)
    found = found.select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("position"), "witness",
                         F.col("digest").alias("subroot"))
    for level in reversed(levels):
        found = extend_witnesses(level, found, block_levels)
    return found.drop("tree", "position").withColumn("root", F.lit(root and root.digest).cast("string"))


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    def up(d: Column, w: Column) -> Column:
        before = w["place"] * F.length(d)
        return F.sha2(F.concat(F.substr(w["beside"], F.lit(1), before), d, F.substr(w["beside"], before + 1)), 256)

    return F.aggregate(witness, digest, up)


def tamper_report(docs: DataFrame, one_in: int = 5, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check every document against the manifest after altering some of them.

    Of those whose id has a CRC-32 divisible by ``one_in``, the text loses its
    capitals A-Z. ``verified`` tells whether a document still leads to the root;
    ``proof_sha256`` is the digest of its witness. Any column may be null; rows with
    equal ids are leaves of their own.
    """
    checkpoint_dir(docs.sparkSession)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % one_in == 0
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("digest"),
                         F.when(altered, row_digest(*fields, F.translate("text", capitals, capitals.lower()))).alias("altered"))
    proven = witnesses(leaves.checkpoint(), block_levels=block_levels)
    proven = proven.withColumn("folded_root", folded(F.coalesce("altered", "digest"), F.col("witness")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         F.sha2(F.array_join("witness.beside", ""), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
