"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

Documents with equal shingle sets form one class, and one of them stands for it.
One permutation gives the least hash in each of BINS bins; an empty bin copies
the bin that its own fixed random order meets first (optimal densification).
Bands of bins are buckets. In a bucket, candidates form a star: every member is
paired with one centre, so a bucket of n members gives n - 1 pairs.

A star can miss a link between two members that are both unlike its centre. So
after a few stars, the members of buckets that are still in several components are
grouped again, by the first shingle that two of them can share, rare shingles
first. Texts on one template then meet only where they share more than the template.
In these groups every pair is compared, unless its sizes rule it out or other links
join it already.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import components, written
from feedlens.llm.texts import SpanHashes, each, map_texts, mixed, shingle_set
from feedlens.operators.lookups import bounded_broadcast

BINS, BAND = 128, 5  # 25 bands: a pair at similarity 0.8 shares none with odds of 5 in 100,000
STARS = 3

# Shingles in more documents than this are put last when documents are grouped by
# shingle. Most such shingles whose counts are sent to every task.
RARE, BROADCAST_SHINGLES = 8, 1_000_000

# Most documents whose ids are sent to every task to pick their texts; more are
# joined through a shuffle.
BROADCAST_NODES = 2_000_000

_random = np.random.default_rng(7)
_DONORS = np.stack([_random.permutation(BINS) for _ in range(BINS)])
_EDGES = np.arange(1, BINS, dtype=np.uint64) << np.uint64(64 - 7)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the set's MinHash signature."""
    if len(shingles) == 0:
        return np.empty(0, np.int64)
    first = np.r_[0, np.searchsorted(shingles, _EDGES)]
    filled = np.r_[first[1:], len(shingles)] > first
    donor = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    donor[empty] = _DONORS[empty, filled[_DONORS[empty]].argmax(1)]
    signature = shingles[first[donor]]
    starts = np.arange(0, BINS - BAND + 1, BAND)
    keys = SpanHashes(signature).of(starts, starts + BAND)
    return mixed(keys + starts.astype(np.uint64)).view(np.int64)


def _describe(data: np.ndarray) -> tuple:
    shingles = shingle_set(data)
    content = SpanHashes(shingles).of(np.array([0]), np.array([len(shingles)]))
    return len(shingles), int(content.view(np.int64)[0]), band_keys(shingles)


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more
    between their sets of five-word shingles (see ``shingle_set``).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links
    lead to, its own included) and ``kept`` (true for that document), one row for each
    input row. Texts without words have no links. Rows with equal ids are taken
    as copies of one document; rows without an id are left out.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    sets = written(map_texts(texts, "text", "n_shingles bigint, content bigint, bands array<bigint>",
                             each(_describe), as_bytes=True))
    classes = written(sets.filter("n_shingles > 0").groupBy("content", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")))

    roots = link_classes(classes, texts, percent)
    named = (classes.select("content", "n_shingles", "node").join(roots, "node", "left")
             .select("content", "n_shingles", F.coalesce("root", "node").alias("component")))
    found = sets.select("doc_id", "n_shingles", "content").join(named, ["content", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))


def link_classes(classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of each class that confirmed links lead to a lesser one."""
    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = written(members.join(shared, "bucket"))
    # A document that meets many others is likely the one they were copied from.
    weights = members.groupBy("node").agg(F.sum("members").alias("weight"))
    members = written(members.drop("members").join(weights, "node").withColumn("root", F.col("node")))
    sets = written(whole_sets(texts, weights))

    links = None
    for star in range(STARS):
        if star == 0:
            rank = F.struct((-F.col("weight")).alias("a"), F.col("node").alias("b"))
        else:
            rank = F.struct(F.xxhash64("node", "bucket", F.lit(star)).alias("a"), F.col("node").alias("b"))
        centres = members.groupBy("bucket").agg(
            F.min_by(F.struct("node", "root"), rank).alias("centre"),
            F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        # A bucket within one component has nothing left to find.
        members = written(members.join(centres.drop("low", "high"), "bucket"))
        new = written(confirm(_pairs(members), sets, percent))
        members = members.drop("centre")
        if not new.isEmpty():
            links = _joined(links, new)
            members = _rooted(members, links)
    several = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    left = written(members.join(several, "bucket", "left_semi").select("node", "root").distinct())
    links = _link_rest(left, sets, links, percent)
    if links is None:
        return classes.select("node", F.col("node").alias("root")).limit(0)
    return links


def _pairs(members: DataFrame) -> DataFrame:
    """Each member with its ``centre``, unless links join them already."""
    return (members.filter("root != centre.root")
            .select(F.least("node", "centre.node").alias("u"), F.greatest("node", "centre.node").alias("v"))
            .distinct())


def _joined(roots: DataFrame | None, new: DataFrame) -> DataFrame:
    return components(new if roots is None else roots.toDF("u", "v").union(new))


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    return (members.drop("root").join(roots.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
            .withColumn("root", F.coalesce("root", "node")).drop("n"))


def _by_first_shared(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each document under every shingle that can be the first it shares with a
    similar one; ``rest`` counts its shingles from there on."""
    every = sets.join(nodes, "node").select("node", "root", F.size("shingles").alias("size"),
                                            F.explode("shingles").alias("shingle"))
    common = every.groupBy("shingle").agg(F.count("*").alias("times")).filter(F.col("times") > RARE)
    common = bounded_broadcast(written(common), BROADCAST_SHINGLES)
    ordered = every.join(common, "shingle", "left").groupBy("node", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("times", F.lit(0)), "shingle"))).alias("ordered"))
    # Similar sets differ in few shingles, so the first shared one comes early.
    early = F.slice("ordered", F.lit(1), F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1)
    return (ordered.select("node", "root", "size", F.posexplode(early).alias("before", "at"))
            .select("node", "root", "size", F.col("at.shingle").alias("shingle"), (F.col("size") - F.col("before")).alias("rest")))


def _link_rest(nodes: DataFrame, sets: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame | None:
    """``roots`` with all links among ``nodes`` added.

    Each round compares the smallest sets of a group with all its members and then
    takes them out, four times as many as the round before.
    """
    if nodes.isEmpty():
        return roots
    members, parts = _by_first_shared(nodes, sets, percent), 1
    while True:
        groups = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                                F.min("size").alias("least")).filter("low < high")
        enough = (100 + percent) * F.col("rest") >= percent * (F.col("size") + F.col("least"))
        members = written(members.join(groups, "shingle").filter(enough).drop("low", "high", "least"))
        if members.isEmpty():
            return roots
        centres = written(members.groupBy("shingle", F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part")).agg(
            F.min_by(F.struct("node", "root", "size", "rest"), F.struct("size", "node")).alias("centre")).drop("part"))
        alike = ((100 + percent) * F.least("rest", "centre.rest") >= percent * (F.col("size") + F.col("centre.size")))
        new = written(confirm(_pairs(members.join(centres, "shingle").filter(alike)), sets, percent))
        members = members.join(centres.select("shingle", F.col("centre.node").alias("node")), ["shingle", "node"], "left_anti")
        if not new.isEmpty():
            roots = _joined(roots, new)
            members = _rooted(members, roots)
        parts *= 4


def whole_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the documents that share a bucket with others."""
    wanted = bounded_broadcast(nodes.select(F.col("node").alias("doc_id")), BROADCAST_NODES)
    return map_texts(texts.join(wanted, "doc_id", "left_semi"), "text", "shingles array<bigint>",
                     each(lambda t: (shingle_set(t).view(np.int64),)),
                     as_bytes=True).withColumnRenamed("doc_id", "node")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose whole shingle sets are as similar as asked."""
    u = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    v = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    return pairs.join(u, "u").join(v, "v").filter(100 * common >= percent * union).select("u", "v").distinct()
