"""How far the sources of a language differ in their words.

Each source gives every term of its language a probability; the divergence of two
sources, in each direction, is the chi-square distance of those probabilities. Terms
that a source lacks count as well, so a source is compared on the whole vocabulary.

A source's counts are kept as sorted lists of (term id, probability), cut into slices of
the vocabulary. Two sources meet slice by slice: the shorter list is looked up in the
longer one, and terms that one or both lack are priced without listing them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import written
from feedlens.operators.lookups import bounded_broadcast

# A term belongs to a language's vocabulary if so many of its documents have it.
LEAST_DOCUMENTS = 3

# Probabilities are whole numbers of this fraction, from 1 up.
SCALE = 1_000_000_000

# Most characteristic terms that are reported for each source.
TOP_TERMS = 200

# Consecutive term ids in a slice, as a power of two.
SLICE_BITS = 12

# Different terms that a task counts before it passes them on, and bytes split at once.
COUNTED_TERMS = 300_000
PIECE = 4 << 20

# Letters A-Z become small, other ASCII characters blanks; all others are parts of terms.
_AS_TERMS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a piece at a time."""
    text, start = text.translate(_AS_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` of each source; a row with a null term
    for every source, even one without terms. Null values are read as ''."""
    def run(batches):
        found: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                times, docs = found.setdefault((lang, source), (Counter(), Counter()))
                size -= len(docs)
                here = set()
                for terms in terms_of(text):
                    times.update(terms)
                    here.update(terms)
                docs.update(here)
                size += len(docs)
                if size > COUNTED_TERMS:
                    yield from packed(found)
                    found, size = {}, 0
        yield from packed(found)

    def packed(found):
        for (lang, source), (times, docs) in found.items():
            n = len(times) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n), pa.array([source] * n), pa.array([None, *times], pa.binary()),
                pa.array([0, *times.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, times)], pa.int64()),
            ], names=["lang", "source", "term", "count", "docs"])

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(run, "lang string, source string, term binary, count bigint, docs bigint")
    return (counts.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _probability(count: str, total: str) -> Column:
    """Add-one smoothed, exact for counts of any size; null without a vocabulary."""
    return F.expr(f"1 + (CAST({count} + 1 AS decimal(20, 0)) * {SCALE}) div nullif({total} + vocabulary, 0)")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _price(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) * (p - q) // q).sum())


def price_slice(a: tuple, b: tuple, n_terms: int) -> tuple[int, int]:
    """Distance of a to b and of b to a over one slice of ``n_terms`` terms.

    Each side is (sorted term ids, probabilities, probability of a missing term).
    """
    if len(a[0]) > len(b[0]):
        return price_slice(b, a, n_terms)[::-1]
    (ids, p, p0), (others, q, q0) = a, b
    at = np.searchsorted(others, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(others)
    both[inside] = others[at[inside]] == ids[inside]
    alone = np.ones(len(others), bool)
    alone[at[both]] = False
    neither = n_terms - len(ids) - int(alone.sum())
    pairs = [(p[both], q[at[both]]), (p[~both], np.int64(q0)), (np.int64(p0), q[alone])]
    there = sum(_price(x, y) for x, y in pairs) + neither * ((p0 - q0) ** 2 // q0)
    back = sum(_price(y, x) for x, y in pairs) + neither * ((p0 - q0) ** 2 // p0)
    return there, back


def _price_rows(batches):
    for batch in batches:
        column = {name: batch.column(name) for name in batch.schema.names}

        def side(i: int, s: str) -> tuple:
            held = column[f"terms_{s}"][i].values
            ids, p = held.flatten() if held is not None else (pa.array([], pa.int64()),) * 2
            return ids.to_numpy(), p.to_numpy().astype(np.int64), column[f"missing_{s}"][i].as_py()

        sums = [price_slice(side(i, "a"), side(i, "b"), column["n_terms"][i].as_py()) for i in range(batch.num_rows)]
        there, back = zip(*sums) if sums else ((), ())
        yield pa.RecordBatch.from_arrays(
            [column["lang"], column["source_a"], column["source_b"], pa.array(there, pa.int64()), pa.array(back, pa.int64())],
            names=["lang", "a", "b", "there", "back"])


def _pair_distances(kept: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each source and each other one of its language."""
    part = F.shiftright("id", SLICE_BITS).alias("slice")
    lists = kept.groupBy("lang", "source", part).agg(F.sort_array(F.collect_list(F.struct("id", F.col("p").cast("int")))).alias("terms"))
    slices = terms.groupBy("lang", part).agg(F.count("*").alias("n_terms"))
    # Each source has a row in every slice, if need be without terms.
    sides = slices.join(groups.select("lang", "source", "missing"), "lang").join(lists, ["lang", "source", "slice"], "left")
    a, b = (sides.withColumnsRenamed({c: f"{c}_{s}" for c in ("source", "missing", "terms")}) for s in "ab")
    met = a.join(b.drop("n_terms"), ["lang", "slice"]).filter("source_a < source_b")
    priced = met.mapInArrow(_price_rows, "lang string, a string, b string, there bigint, back bigint")
    sums = priced.groupBy("lang", "a", "b").agg(F.sum("there").alias("there"), F.sum("back").alias("back"))
    both = sums.selectExpr("lang", "stack(2, a, b, there, b, a, back) AS (source, item, value)")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    return pairs.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("bigint")))


def divergence_audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the others of its language and with the language.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has the distance from
    each other source, part ``term`` the ``top`` terms that the source uses more than
    its language does. Ranks go by value, equal ones by item. Null texts, languages
    and sources are read as ''; repeated rows count again; a language without a
    vocabulary has distances of 0.
    """
    counts = written(term_counts(docs))
    terms = written(counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("in_lang"))
                    .filter(F.col("docs") >= least_documents)
                    .select("lang", "term", "in_lang", F.monotonically_increasing_id().alias("id")))
    kept = counts.select("lang", "source", "term", "count").join(terms, ["lang", "term"])
    languages = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("in_lang").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = written(counts.filter("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
                     .join(languages, "lang", "left").na.fill(0, ["total", "vocabulary", "lang_total"])
                     .withColumn("missing", _probability("0", "total")))
    kept = written(kept.join(bounded_broadcast(groups), ["lang", "source"])
                   .withColumns({"p": _probability("count", "total"), "q": _probability("in_lang", "lang_total")})
                   .select("lang", "source", "term", "id", "p", "q"))

    def ranked(values: DataFrame, part: str) -> DataFrame:
        rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
        return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    usual = kept.filter("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    return ranked(_pair_distances(kept, terms, groups), "pair").unionAll(ranked(usual, "term").filter(F.col("rank") <= top))


# DuckDB reference: every source's whole vocabulary written out.
DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents
), w AS (
  SELECT doc, lang, source, translate(unnest(terms), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d
), v AS (
  SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), g AS (
  SELECT DISTINCT lang, source FROM d
), c AS (
  SELECT g.lang, g.source, v.term, v.n, coalesce(k.count, 0) AS count
  FROM g JOIN v USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS count FROM w GROUP BY ALL) k USING (lang, source, term)
), p AS (
  SELECT lang, source, term, count, 1 + 1000000000 * (count + 1)::HUGEINT // (sum(count) OVER s + count(*) OVER s) AS p,
         1 + 1000000000 * (n + 1)::HUGEINT // (sum(n) OVER s + count(*) OVER s) AS q
  FROM c WINDOW s AS (PARTITION BY lang, source)
), r AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // y.p) FROM p x JOIN p y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE count > 0 AND p > q
), o AS (
  SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
         CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
  FROM r
)
SELECT * FROM o WHERE part = 'pair' OR rank <= 200
"""
