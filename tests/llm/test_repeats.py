"""Removed passages equal a brute-force search for repeated strings."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm.repeats import SHUFFLE_CLEANUP, WIDTH, IndexFamily, cut_repeats, stored
from tests.conftest import tables
from tests.llm.conftest import prose


def brute_force(docs: dict[int, str]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc in sorted(docs):
        data = (docs[doc] or "").encode()
        strings = [data[i:i + WIDTH] for i in range(len(data) - WIDTH + 1)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + WIDTH] = b"\1" * WIDTH
        seen.update(strings)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        out[doc] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def check(docs):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(docs).collect()}
    assert found == brute_force({r.doc_id: r.text for r in docs.collect()})
    return found


def test_shared_passages_of_all_lengths(spark):
    r = random.Random(5)
    shared = [prose(i, 60) for i in range(6)]
    rows = []
    for i in range(150):
        text = prose(1000 + i, 20)
        for _ in range(r.randint(0, 3)):
            s = r.choice(shared)
            a = r.randrange(len(s) - 80)
            text += s[a:a + r.choice([30, 49, 50, 51, 70, 200])] + prose(r.randrange(10**6), r.randint(0, 8))
        rows.append((i * 3, text))
    rows += [(1, "ha " * 100), (4, "ha " * 60 + "ho " * 60), (7, "ha " * 200), (1000, rows[0][1])]
    found = check(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found[1000][1] == found[1000][0] > 0


def test_anchors_with_many_runs(spark, monkeypatch):
    monkeypatch.setattr("feedlens.llm.repeats.HOT_RUNS", 3)
    shared = prose(1, 60)
    check(spark.createDataFrame([(i, prose(50 + i, 5) + shared[i % 7:] + prose(90 + i, 5)) for i in range(40)],
                                "doc_id bigint, text string"))


def test_levels_merge_as_they_grow(monkeypatch):
    """Texts of few letters, zero bytes among them, so that strings share long beginnings."""
    monkeypatch.setattr("feedlens.llm.repeats.SCAN_STRINGS", 7)
    family, r, seen = IndexFamily(), np.random.default_rng(1), {}
    pool = r.choice(np.array([0, 0, 0, 97, 255], np.uint8), 3000)
    for doc in range(0, 400, 2):
        starts = r.integers(0, len(pool) - WIDTH - 9, 2)
        text = np.concatenate([pool[s:s + WIDTH + 9] for s in starts])
        at = np.r_[0:10, WIDTH + 9:WIDTH + 19]
        docs = np.repeat([doc, doc + 1], 10)
        held = family.add(text, at, docs)
        strings = [text[a:a + WIDTH].tobytes() for a in at]
        for s, d in zip(strings, docs.tolist()):
            seen.setdefault(s, d)
        assert held.tolist() == [seen[s] < d for s, d in zip(strings, docs.tolist())]
    for level in family.levels:
        strings = [level.text[a:a + WIDTH].tobytes() for a in level.at]
        assert strings == sorted(set(strings)) and level.docs.tolist() == [seen[s] for s in strings]
    sizes = [len(level.at) for level in family.levels]
    assert sum(sizes) == len(seen) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    check(odd_docs)
    assert cut_repeats(no_docs).count() == 0


def test_stored_documents(spark):
    check(spark.read.parquet(f"{tables('sf0.001')}/documents.parquet"))


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled() -> int:
        local = spark.sparkContext.getConf().get("spark.local.dir")
        return sum(len([f for f in files if f.startswith("shuffle_")]) for _, _, files in os.walk(local))

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert shuffled() <= before and rows.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
