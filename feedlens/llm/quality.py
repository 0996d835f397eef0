"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import SpanHashes, each, map_texts, of_bytes, word_spans
from feedlens.operators.lookups import bounded_broadcast
from feedlens.session import checkpoint_dir

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)

# Measures that have adaptive limits, each a ratio so that long texts don't
# stand out by their length alone.
MEASURES = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}

# Least distance of a limit from the quartile it starts at. Without it, groups
# whose documents are all alike would reject on the smallest difference. That of
# repeat_share is below the base rule's fifth, or its limit would never decide.
LEAST_ROOM = {"word_length": 4.0, "symbol_share": 0.06, "dup_line_share": 0.5, "repeat_share": 0.15}

# Largest table of (language, source) limits that is sent to every task.
BROADCAST_GROUPS = 100_000


def text_counts(data: np.ndarray) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    starts, ends = word_spans(data)
    if len(starts) == 0:
        return 0, 0, 0, 0, 0, 0
    hashes = of_bytes(data)
    leading = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leading[1:])
    word_chars = int((leading[ends] - leading[starts]).sum())

    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.r_[0, breaks + 1], np.r_[breaks, len(data)]
    used = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = hashes.of(line_starts[used], line_ends[used])
    n_dup_lines = len(lines) - len(np.unique(lines))

    windows = SpanHashes(hashes.of(starts, ends)).windows(5)
    _, of, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[of] > 1)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + 5, -1)
    n_repeat_words = int((np.cumsum(edges) > 0).sum())
    return len(starts), word_chars, int(np.isin(data, SYMBOLS).sum()), len(lines), n_dup_lines, n_repeat_words


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its counts; see ``text_counts``. Null or blank: zeros."""
    fields = ", ".join(f"{c} bigint" for c in
                       ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"))
    return map_texts(docs, text, fields, each(text_counts), as_bytes=True)


def adaptive_limits(counts: DataFrame, groups: list[str], room: float = 4.0) -> DataFrame:
    """Bounds of each measure in each group, from mergeable quantile sketches.

    A bound lies ``room`` times the distance of the quartiles beyond the upper
    quartile (for word length also below the lower one), at least LEAST_ROOM away.
    Each task sketches its own documents and the sketches merge, so a group of
    any size costs a few kilobytes.
    """
    sketches = counts.filter("n_words > 0").groupBy(*groups).agg(
        *[F.kll_sketch_agg_double(F.expr(f"double({e})")).alias(m) for m, e in MEASURES.items()])

    def bounds(m: str) -> list[Column]:
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        away = F.greatest(room * (high - low), F.lit(LEAST_ROOM[m]))
        return [(low - away).alias(f"{m}_min"), (high + away).alias(f"{m}_max")]

    return sketches.select(*groups, *[b for m in MEASURES for b in bounds(m)])


def stricter_limits(counts: DataFrame, room: float = 4.0) -> DataFrame:
    """Limits of each language and source, none wider than those of the whole language.

    Where much of a source is junk, its own quartiles are those of junk.
    """
    own = adaptive_limits(counts, ["lang", "source"], room).alias("own")
    whole = adaptive_limits(counts, ["lang"], room).alias("whole")
    bounds = [pick(f"own.{m}_{end}", f"whole.{m}_{end}").alias(f"{m}_{end}")
              for m in MEASURES for pick, end in ((F.greatest, "min"), (F.least, "max"))]
    return (own.join(F.broadcast(whole), F.col("own.lang").eqNullSafe(F.col("whole.lang")))
            .select("own.lang", "own.source", *bounds))


def quality_verdicts(docs: DataFrame, room: float = 4.0) -> DataFrame:
    """Counts, base rule and verdict for every document.

    Columns: doc_id, the counts, lang and source last, ``base_failed`` (fewer than 10 words,
    or over a fifth of the words in repeated five-word windows) and ``kept``: the
    base rule holds and every measure is within the limits of the document's
    language and source and of its language. Null languages and sources are groups of their own. Rows
    with equal ids are judged one by one.
    """
    checkpoint_dir(docs.sparkSession)
    counts = measure(docs.select("doc_id", "lang", "source", "text")).checkpoint()
    limits = stricter_limits(counts, room)
    limits = bounded_broadcast(limits.withColumnsRenamed({"lang": "for_lang", "source": "for_source"}), BROADCAST_GROUPS)
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("for_lang"))
                         & F.col("source").eqNullSafe(F.col("for_source")), "left")
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    within = [F.expr(f"double({e}) <= {m}_max") for m, e in MEASURES.items()]
    within.append(F.expr(f"double({MEASURES['word_length']}) >= word_length_min"))
    good = within[0]
    for w in within[1:]:
        good = good & w
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         F.when(failed, False).otherwise(F.coalesce(good, F.lit(False))).alias("kept"),
                         "lang", "source")
