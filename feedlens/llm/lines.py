"""Remove lines that repeat an earlier line of any document up to one word.

Two lines are within the bound when one word inserted, deleted or replaced makes
them equal; white space doesn't count. In long lines of few words, as in scripts
without spaces, each character counts as a word. The search is a join of deletion
neighbourhoods: a line's variants are the line without one of its words. Two
lines of equal length within the bound share a variant with the word missing at
the same place; if one has a word more, one of its variants is the other line.

Variants are many, so only lines that can have a partner get them: one edit leaves
the first or the second half of a line as it was, and such a half must occur in
another line too.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import SpanHashes, each, map_texts, quoted, word_hashes
from feedlens.operators.lookups import bounded_broadcast
from feedlens.session import checkpoint_dir

# Lines with fewer words and fewer characters say too little to be called copies
# when they differ; equal ones are copies at any length.
LEAST_WORDS, LEAST_CHARS = 8, 20
_MANY_WORDS = rf"^[ \t-\r]*+(?:[^ \t-\r]++[ \t-\r]++){{{LEAST_WORDS - 1}}}[^ \t-\r]"

# Most places of lines that are sent to every task to pick the lines' texts; more are
# joined through a shuffle.
BROADCAST_LINES = 500_000

_WORD = re.compile(r"[^ \t-\r]+")  # other kinds of space are parts of words, as in _words


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, "[ \\t-\\r]+"), "")


def _spaced(line: Column) -> Column:
    """The line, its characters set apart if it has few words but many characters."""
    few = ~line.rlike(_MANY_WORDS) & (F.length(F.regexp_replace(line, "[ \\t-\\r]+", "")) >= LEAST_CHARS)
    return F.when(few, F.regexp_replace(line, "([^ \\t-\\r])", "$1 ")).otherwise(line)


def _halves(words: Column) -> Column:
    """Keys of the ends that one edit can leave unchanged. A partner may have a
    word more or less, so both lengths that its halves can have are covered."""
    n = F.greatest(F.size(words), F.lit(1))
    keys = []
    for length in (F.floor((n - 1) / 2), F.floor(n / 2)):
        length = length.cast("int")
        keys.append(F.xxhash64(F.lit("head"), F.slice(words, F.lit(1), length)))
        keys.append(F.xxhash64(F.lit("tail"), F.slice(words, n - length + 1, length)))
    return F.array_distinct(F.array(*keys))


def deletion_variants(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Hashes of the line (place -1) and of the line without the word at each place."""
    words = SpanHashes(word_hashes(data))
    n = len(words.sums) - 1
    ends = words.sums[-1]
    closed_up = (ends - words.sums[1:]) * words.down[1] if n else words.sums[:0]
    variants = np.r_[ends, words.sums[:-1] + closed_up]
    return variants.view(np.int64), np.arange(-1, n, dtype=np.int32)


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether at most one inserted, deleted or replaced word separates the lines."""
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    same = 0
    while same < len(shorter) and shorter[same] == longer[same]:
        same += 1
    rest = len(longer) - same - 1
    return rest <= 0 or shorter[len(shorter) - rest:] == longer[len(longer) - rest:]


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that has an earlier partner.

    Earlier means a smaller id, or the same id and a smaller line number. Partners
    are judged on the input: a line goes even if its partner goes as well. Lines
    under both LEAST_WORDS and LEAST_CHARS have only equal ones as partners, and blank
    lines have none. Rows without an id take no part.
    """
    checkpoint_dir(docs.sparkSession)
    spelled = docs.filter(quoted(key).isNotNull()).select(
        quoted(key).alias("doc_id"), F.posexplode(F.split(quoted(text), "\n")).alias("line", "said")).withColumn("said", _spaced(F.col("said")))
    words = _words(F.col("said"))
    # Blank lines are told apart only after the checkpoint, or every line would be split twice.
    places = spelled.select("doc_id", "line", F.size(words).alias("size"), F.xxhash64(words).alias("content"),
                            _halves(words).alias("halves")).checkpoint().filter("size > 0")
    place = F.struct("doc_id", "line")
    first = places.groupBy("content").agg(F.min(place).alias("first"), F.first("halves").alias("halves"),
                                          F.first("size").alias("size"), F.count("*").alias("times")).checkpoint()

    halves = first.filter(F.col("size") >= LEAST_WORDS).select("content", F.explode("halves").alias("half"))
    met = halves.groupBy("half").agg(F.count("*").alias("lines")).filter("lines > 1")
    possible = halves.join(met, "half").select("content").distinct().join(first, "content").select("first.*")
    possible = bounded_broadcast(possible.checkpoint(), BROADCAST_LINES)
    lines = spelled.join(possible, ["doc_id", "line"]).checkpoint()
    late = _later_partners(lines).select(F.xxhash64(_words(F.col("said"))).alias("content")).distinct()

    repeated = first.filter("times > 1").select("content", "first", F.lit(False).alias("all"))
    gone = repeated.join(late, "content", "left_anti").union(
        first.join(late, "content").select("content", "first", F.lit(True).alias("all")))
    gone = bounded_broadcast(gone.checkpoint(), BROADCAST_LINES)
    return (places.select("doc_id", "line", "content").join(gone, "content")
            .filter(F.col("all") | (place != F.col("first"))).select("doc_id", "line"))


def _later_partners(lines: DataFrame) -> DataFrame:
    """The lines (all different) that have an earlier one within the bound."""
    place = F.struct("doc_id", "line").alias("place")
    variants = map_texts(lines.select("doc_id", "line", "said"), "said", "variants array<bigint>, missing array<int>",
                         each(deletion_variants), as_bytes=True)
    variants = (variants.select(place, F.inline(F.arrays_zip("variants", "missing")))
                .toDF("place", "variant", "missing").checkpoint())
    # The earliest line of each kind of partner is enough, so no pairs are listed.
    replaced = variants.filter("missing >= 0").groupBy("variant", "missing").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")).filter("earliest < latest")
    whole = variants.filter("missing < 0").groupBy("variant").agg(F.min("place").alias("earliest"))
    longer = variants.filter("missing >= 0").groupBy("variant").agg(F.min("place").alias("earliest"))
    found = (variants.join(replaced.drop("latest"), ["variant", "missing"]).select("place", "earliest")
             .union(variants.filter("missing >= 0").join(whole, "variant").select("place", "earliest"))
             .union(variants.filter("missing < 0").join(longer, "variant").select("place", "earliest"))
             .filter("earliest < place").groupBy("place").agg(F.min("earliest").alias("earliest")))
    said = lines.select(place, "said")
    pairs = (found.join(said, "place")
             .join(said.select(F.col("place").alias("earliest"), F.col("said").alias("partner")), "earliest"))
    return pairs.select("said", "partner").mapInArrow(_verified, "said string")


def _verified(batches):
    for batch in batches:
        said, partners = (c.to_pylist() for c in batch.columns)
        near = [a for a, b in zip(said, partners) if within_one_word(_WORD.findall(a), _WORD.findall(b))]
        yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], names=["said"])


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; see ``repeated_lines``.

    Adds ``n_lines`` and ``n_removed`` (int; they replace columns of those names).
    Every row stays, if need be with an empty text; null texts stay null.
    """
    gone = repeated_lines(docs, key, text).groupBy(F.col("doc_id").alias("gone_id")).agg(
        F.collect_set("line").alias("gone"))
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*map(quoted, kept)).alias("row"), quoted(key).alias("id"))
    joined = rows.join(gone, F.col("id") == F.col("gone_id"), "left").select("row.*", F.col("gone").alias("n_removed"))
    schema = docs.select(*map(quoted, kept)).schema.add("n_lines", "integer").add("n_removed", "integer")
    at = kept.index(text)

    def cut(batches):
        for batch in batches:
            *columns, gone = batch.columns
            texts = columns[at].to_pylist()
            n_lines = [0 if t is None else t.count("\n") + 1 for t in texts]
            for i, lines in enumerate(gone.to_pylist()):
                if lines:
                    lines = set(lines)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in lines)
            columns[at] = pa.array(texts, columns[at].type)
            counts = gone.value_lengths().fill_null(0).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int32()), counts], names=schema.names)

    return joined.mapInArrow(cut, schema)
