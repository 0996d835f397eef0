"""Remove passages that an earlier document holds, byte by byte.

A byte goes if it lies in a string of WIDTH bytes that also starts in a document
with a smaller id.

*Runs.* Neighbouring strings mostly share the least hash among the GRAM-byte
pieces inside them, their anchor. They form a run: about one for every 18 bytes.
Only runs whose anchor occurs in several documents can match. A run that an
earlier document holds in full is told by its hash. At the ends of passages runs
agree in part only, and there every string has to be looked up.

*A logarithmic family of suffix arrays* does that. The texts of such runs are dealt
out by anchor, so equal strings meet in one task, in the order of their documents.
Each new batch gets a suffix array: the places where its strings start, ordered by their
first WIDTH bytes, each with its first document. It is scanned side by side with the levels
that hold all earlier batches, byte for byte, and what is new becomes another level.
Levels of about equal size merge into one twice as large, so few have to be
scanned, and a string is moved only as often as its level doubles.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import byte_rows, each, map_texts, of_bytes, quoted, slices
from feedlens.operators.lookups import bounded_broadcast
from feedlens.session import checkpoint_dir

WIDTH, GRAM = 50, 16

# Most documents whose spans are sent to every task, and most starts of runs (4 bytes
# each, a document counting as 8 of them); more are joined through a shuffle.
BROADCAST_DOCS, BROADCAST_STARTS = 500_000, 10_000_000

# Bits in a sketch: 32 MB. It thins out what is shuffled and never decides: a key
# that it lets through by mistake finds no partner later.
SKETCH_BITS = 1 << 28
CHUNK_WORDS = 512  # words of 64 bits in a row of the sketch

# An anchor with more runs than this isn't dealt to one task. Its strings are
# compared through an aggregation, which combines equal ones in every task first.
HOT_RUNS = 5000

# Text of runs indexed at once. Sorting copies out its strings, up to WIDTH bytes for each byte.
BATCH_BYTES = 1 << 20

# Strings of a suffix array that are copied out at once while it is scanned: 3 MB.
SCAN_STRINGS = 1 << 16

# Text of runs dealt to one task. Its suffix arrays take up to 17 bytes for each of these.
TASK_BYTES = 32 << 20


def sketch(keys: DataFrame, key: str) -> DataFrame:
    """A bit for each key, in at most SKETCH_BITS / 64 / CHUNK_WORDS rows of words."""
    index = F.expr(f"shiftright(`{key}` & {SKETCH_BITS - 1}, 6)")
    words = keys.groupBy(index.alias("index")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(`{key}` & 63 AS INT)))").alias("bits"))
    chunks = words.groupBy(F.expr(f"index div {CHUNK_WORDS}").alias("chunk")).agg(
        F.collect_list(F.struct((F.col("index") % CHUNK_WORDS).alias("at"), "bits")).alias("set"))

    def spread(batches):
        for batch in batches:
            size = batch.num_rows
            dense, at = np.zeros((size, CHUNK_WORDS), np.int64), batch.column(1).flatten()
            row = np.repeat(np.arange(size), batch.column(1).value_lengths().to_numpy())
            dense[row, at.field("at").to_numpy()] = at.field("bits").to_numpy()
            words = pa.ListArray.from_arrays(np.arange(0, dense.size + 1, CHUNK_WORDS, dtype=np.int32), dense.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), words], names=["chunk", "words"])

    return chunks.mapInArrow(spread, "chunk bigint, words array<bigint>")


def in_sketch(rows: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """The rows whose key has its bit set: all that were sketched, and few others
    while the sketch isn't full."""
    word = f"shiftright(`{key}` & {SKETCH_BITS - 1}, 6)"
    is_set = F.expr(f"shiftright(words[CAST({word} % {CHUNK_WORDS} AS INT)], CAST(`{key}` & 63 AS INT)) & 1 = 1")
    return rows.join(F.broadcast(bits), (F.expr(f"{word} div {CHUNK_WORDS}") == F.col("chunk")) & is_set).drop("chunk", "words")


# Lets Spark remove what a query has shuffled as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder, compressed, and read them back.

    What was shuffled to make them leaves the disk at once, not only when the driver
    happens to collect its garbage.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def runs_of(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of strings, anchor and content hash of each run of the text."""
    if len(data) < WIDTH:
        none = np.empty(0, np.int64)
        return none.astype(np.int32), none.astype(np.int32), none, none
    hashes = of_bytes(data)
    least, covered, wanted = hashes.windows(GRAM), 1, WIDTH - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], len(least)]
    content = hashes.of(starts, ends - 1 + WIDTH)
    return (starts.astype(np.int32), (ends - starts).astype(np.int32),
            least[starts].view(np.int64), content.view(np.int64))


def shared_runs(docs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs in several documents, and few others: doc_id,
    start, strings, anchor and content."""
    anchors = map_texts(docs, "text", "anchors array<bigint>", each(lambda t: (np.unique(runs_of(t)[2]),)), as_bytes=True)
    common = (anchors.select(F.explode("anchors").alias("anchor"))
              .groupBy("anchor").agg(F.count("*").alias("docs")).filter("docs > 1"))
    bits = stored(sketch(common, "anchor"))
    runs = map_texts(docs, "text", "start array<int>, strings array<int>, anchor array<bigint>, content array<bigint>",
                     each(runs_of), as_bytes=True)
    runs = runs.select("doc_id", F.inline(F.arrays_zip("start", "strings", "anchor", "content")))
    return in_sketch(runs, "anchor", bits)


def held_in_full(rows: DataFrame) -> DataFrame:
    """Those rows (doc_id, start, strings, content) whose content a document with a
    smaller id has as well."""
    repeated = stored(rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .filter("first < last").drop("last"))
    near = in_sketch(rows, "content", sketch(repeated, "content"))
    return near.join(repeated, "content").filter("first < doc_id").select("doc_id", "start", "strings")


def texts_of(docs: DataFrame, runs: DataFrame, single: bool) -> DataFrame:
    """The text under each run, with its anchor; or, with ``single``, the content
    hash of every string in the runs."""
    wanted = stored(runs.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("start").alias("starts")))
    if (wanted.agg(F.sum(F.size("starts") + 8)).first()[0] or 0) <= BROADCAST_STARTS:
        wanted = F.broadcast(wanted)
    chosen = docs.join(wanted, F.col("doc_id") == F.col("of"))
    names = ["doc_id", "start", "strings", "content"] if single else ["doc_id", "start", "anchor", "run"]

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                for doc, wanted, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), byte_rows(part.column(2))):
                    start, count, anchor, _ = runs_of(text)
                    chosen = np.isin(start, wanted)
                    start, count, anchor = start[chosen], count[chosen], anchor[chosen]
                    if single:
                        at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
                        made = [at.astype(np.int32), np.ones(len(at), np.int32), of_bytes(text).of(at, at + WIDTH).view(np.int64)]
                    else:
                        made = [start.astype(np.int32), anchor,
                                [text[a:a + n - 1 + WIDTH].tobytes() for a, n in zip(start, count)]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(made[0]), doc)), *map(pa.array, made)], names=names)

    return chosen.select("doc_id", "starts", "text").mapInArrow(
        cut, "doc_id bigint, start int, strings int, content bigint" if single else
        "doc_id bigint, start int, anchor bigint, run binary")


def strings_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Copies of the strings of WIDTH bytes that start at the places ``at``."""
    every = np.ndarray(max(len(text) - WIDTH + 1, 0), f"S{WIDTH}", np.ascontiguousarray(text), strides=(1,))
    return every[at]


class SuffixArray:
    """Places of a text in the order of the strings that start there, all different,
    and the first document with each."""

    def __init__(self, text: np.ndarray, at: np.ndarray, docs: np.ndarray):
        self.text, self.at, self.docs = text, at, docs

    def scan(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of the sorted ``strings`` belongs in the array, and whether it is there.

        Both are read from front to back, SCAN_STRINGS of the array at a time.
        """
        place, found = np.full(len(strings), len(self.at)), np.zeros(len(strings), bool)
        begin = 0
        for low in range(0, len(self.at), SCAN_STRINGS):
            held = strings_at(self.text, self.at[low:low + SCAN_STRINGS])
            end = begin + int(np.searchsorted(strings[begin:], held[-1], "right"))
            within = np.searchsorted(held, strings[begin:end])
            place[begin:end], found[begin:end] = low + within, held[within] == strings[begin:end]
            begin = end
        return place, found

    def merge(self, other: SuffixArray) -> SuffixArray:
        """One array of both, which have no string in common."""
        place, _ = self.scan(strings_at(other.text, other.at))
        return SuffixArray(np.concatenate([self.text, other.text]), np.insert(self.at, place, other.at + len(self.text)),
                           np.insert(self.docs, place, other.docs))


class IndexFamily:
    """Levels of suffix arrays, each at least twice as large as the next."""

    def __init__(self):
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, at: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index the strings at the places ``at`` of a batch's text. Their documents
        ascend from batch to batch and within it. Tells which of them an earlier document holds."""
        strings = strings_at(text, at)
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        opens = np.r_[True, strings[1:] != strings[:-1]][:len(strings)]
        group, strings, at_first = np.cumsum(opens) - 1, strings[opens], order[opens]
        first, known = docs[at_first], np.zeros(len(strings), bool)
        for level in self.levels:
            place, found = level.scan(strings)
            first[found] = level.docs[place[found]]
            known |= found
        if not known.all():
            self.levels.append(SuffixArray(text, at[at_first[~known]], first[~known]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1].at) > len(self.levels[-2].at):
            newer = self.levels.pop()
            self.levels.append(self.levels.pop().merge(newer))
        holder = np.empty(len(order), docs.dtype)
        holder[order] = first[group]
        return holder < docs


def _match_runs(batches):
    """Parts of runs that an earlier document holds; runs come in document order."""
    family = IndexFamily()
    for batch in batches:
        for part in slices(batch, BATCH_BYTES):
            docs, starts = part.column(0).to_numpy(), part.column(1).to_numpy()
            texts = list(byte_rows(part.column(part.num_columns - 1)))
            sizes = np.array([len(t) for t in texts])
            counts = sizes - WIDTH + 1
            run = np.repeat(np.arange(len(texts)), counts)
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = (np.cumsum(sizes) - sizes)[run] + within
            held = family.add(np.concatenate(texts), at, docs[run])
            # Strings in a row make one part.
            follows = np.r_[False, held[:-1]] & (within > 0)
            opens = np.flatnonzero(held & ~follows)
            count = np.diff(np.r_[np.cumsum(held)[opens] - 1, held.sum()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[run[opens]]), pa.array((starts[run[opens]] + within[opens]).astype(np.int32)),
                 pa.array(count.astype(np.int32))], names=["doc_id", "start", "strings"])


def held_in_part(docs: DataFrame, runs: DataFrame, whole: DataFrame) -> DataFrame:
    """Parts of runs, not held in full, that a document with a smaller id has."""
    anchors = stored(runs.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high"),
                                                F.count("*").alias("runs")).filter("low < high").select("anchor", "runs"))
    ends = in_sketch(runs, "anchor", sketch(anchors, "anchor")).join(whole, ["doc_id", "start"], "left_anti")
    hot = bounded_broadcast(anchors.filter(F.col("runs") > HOT_RUNS).select("anchor"))
    ends = stored(ends.select("doc_id", "start", "strings", "anchor"))
    size = ends.agg(F.sum(F.col("strings").cast("bigint") + WIDTH)).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES + 1)
    dealt = (texts_of(docs, ends.join(hot, "anchor", "left_anti"), single=False)
             .repartition(tasks, "anchor").sortWithinPartitions("doc_id"))
    found = dealt.select("doc_id", "start", "run").mapInArrow(_match_runs, "doc_id bigint, start int, strings int")
    return found.union(held_in_full(texts_of(docs, ends.join(hot, "anchor", "left_semi"), single=True)))


def _merged(starts: list[int], counts: list[int]) -> tuple[list[int], list[int]]:
    """Byte spans under runs of strings, joined where they touch."""
    order = np.argsort(starts)
    starts = np.array(starts, np.int64)[order]
    ends = np.maximum.accumulate(starts + np.array(counts, np.int64)[order] - 1 + WIDTH)
    opens = np.r_[True, starts[1:] > ends[:-1]]
    return starts[opens].tolist(), ends[np.r_[opens[1:], True]].tolist()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``of`` (a doc_id), ``starts`` and ``ends`` of the bytes to remove, for each
    document of ``docs`` (doc_id and text) that has any."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.filter("doc_id IS NOT NULL")
    runs = stored(shared_runs(docs))
    whole = stored(held_in_full(runs))
    found = whole.union(held_in_part(docs, runs, whole))

    def merge(batches):
        for batch in batches:
            ids, starts, counts = (batch.column(i) for i in range(3))
            spans = [_merged(s, c) for s, c in zip(starts.to_pylist(), counts.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array([s[i] for s in spans], pa.list_(pa.int64())) for i in range(2))],
                names=["of", "starts", "ends"])

    return (found.groupBy("doc_id").agg(F.collect_list("start").alias("s"), F.collect_list("strings").alias("c"))
            .mapInArrow(merge, "of bigint, starts array<bigint>, ends array<bigint>"))


def _without_spans(batches):
    """Cut spans out of texts, in time that grows with the text, not with the number of spans."""
    for batch in batches:
        for part in slices(batch):
            sizes, spans, kept = [], [], []
            for starts, ends, text in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), byte_rows(part.column(3))):
                sizes.append(len(text))
                spans.append(len(starts or ()))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(ends or ())], [*(starts or ()), len(text)])))
            sizes = np.array(sizes, np.int64)
            removed = sizes - np.array([len(k) for k in kept], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array(removed), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_bytes`` of its UTF-8 text,
    ``n_removed`` bytes in ``n_spans`` runs, and the ``kept`` bytes.

    ``doc_id`` is a long. Null texts are empty. Matches are judged on the input and
    never cross documents; rows with equal ids count as one document, and a row
    without an id keeps its text. A cut may split a character, so ``kept`` is binary.
    """
    texts = docs.select(quoted(key).cast("bigint").alias("doc_id"),
                        F.coalesce(quoted(text), F.lit("")).alias("text"))
    spans = bounded_broadcast(stored(repeated_spans(texts)), BROADCAST_DOCS)
    joined = texts.join(spans, F.col("doc_id") == F.col("of"), "left")
    return joined.select("doc_id", "starts", "ends", "text").mapInArrow(
        _without_spans, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
