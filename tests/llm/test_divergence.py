"""The audit equals its reference SQL and a plain computation on odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feedlens.llm.divergence import DIVERGENCE_SQL, divergence_audit, price_slice, terms_of
from feedlens.tables import load
from tests.conftest import duck, normalise, tables


def brute_force(docs) -> set[tuple]:
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, found = {}, set()
    for r in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(small))
        groups.setdefault(r.lang or "", {}).setdefault(r.source or "", []).append(Counter(terms))
    for lang, sources in groups.items():
        docs_with = Counter(t for texts in sources.values() for c in texts for t in c)
        kept = [t for t, n in docs_with.items() if n >= 3]

        def prices(texts):
            counts = sum(texts, Counter())
            total = sum(counts[t] for t in kept) + len(kept)
            return counts, {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in kept}

        _, q = prices([c for texts in sources.values() for c in texts])
        p = {s: prices(texts) for s, texts in sources.items()}
        for s, (counts, mine) in p.items():
            parts = {"pair": {o: sum((mine[t] - theirs[t]) ** 2 // theirs[t] for t in kept) for o, (_, theirs) in p.items() if o != s},
                     "term": {t: (mine[t] - q[t]) ** 2 // q[t] for t in kept if counts[t] and mine[t] > q[t]}}
            for part, values in parts.items():
                order = sorted(values, key=lambda i: (-values[i], i.encode()))
                found |= {(lang, s, part, i, values[i], n) for n, i in enumerate(order, 1) if part == "pair" or n <= 200}
    return found


def test_stored_documents(spark):
    folder = tables("sf0.001")
    got = divergence_audit(load(spark, folder, "documents"))
    assert normalise(got.collect()) == normalise(duck(folder).sql(DIVERGENCE_SQL).fetchall())


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    assert {tuple(r) for r in divergence_audit(odd_docs).collect()} == brute_force(odd_docs.collect())
    # Made-up rows: a language whose terms are all rare, and mixed case with letters outside ASCII.
    rows = [("xx", "a", "one two"), ("xx", "b", None), ("xx", None, "three"), (None, "a", "Éa éA x"), (None, "b", "ÉA x X_x"),
            ("", "c", "éa\x00x ßX"), ("", "c", "x éa"), (None, None, "x"), ("", "d", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert {tuple(r) for r in divergence_audit(docs).collect()} == brute_force(docs.collect())
    assert divergence_audit(no_docs).count() == 0


COUNTS = st.dictionaries(st.integers(0, 20), st.integers(1, 10**9))


@given(COUNTS, COUNTS, st.integers(1, 10**6), st.integers(1, 10**6))
def test_slices_equal_whole_lists(a, b, a0, b0):
    def side(held, missing):
        ids = sorted(held)
        return np.array(ids, np.int64), np.array([held[i] for i in ids], np.int64), missing

    pairs = [(a.get(i, a0), b.get(i, b0)) for i in range(21)]
    expected = tuple(sum((p - q) ** 2 // d for p, q, d in ((p, q, (q, p)[way]) for p, q in pairs)) for way in (0, 1))
    assert price_slice(side(a, a0), side(b, b0), 21) == expected


def test_long_text_is_split_between_terms():
    text = b"Word " * 2_000_000
    assert sum(len(p) for p in terms_of(text)) == 2_000_000 and {t for p in terms_of(text) for t in p} == {b"word"}
