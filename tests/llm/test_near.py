"""Near-duplicate groups equal those of a comparison of all pairs."""

from __future__ import annotations

import re

from feedlens.llm.near import near_duplicates
from tests.conftest import tables
from tests.llm.conftest import prose


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(docs: dict[int, str], percent: int) -> dict[int, int]:
    sets, root = {d: shingles(t) for d, t in docs.items()}, {d: d for d in docs}
    for a in sorted(docs):
        for b in docs:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def check(docs, percent: int):
    found = near_duplicates(docs, percent).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.component_id for r in found} == all_pairs(texts, percent)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_chains_and_stars(spark):
    # Each text differs from the one before in a few words, so distant ones aren't alike.
    words, rows = prose(1, 200).split(), []
    for i in range(25):
        words[i * 8] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
    base = prose(2, 300).split()
    for i in range(40):
        changed = list(base)
        changed[i * 7] = changed[i * 7 + 3] = f"other{i}"
        rows.append((200 + i, " ".join(changed)))
    rows += [(300, " ".join(base).upper()), (301, prose(3, 4)), (302, prose(3, 4)), (303, prose(3, 3))]
    check(spark.createDataFrame(rows, "doc_id bigint, text string"), 90)


def test_links_among_texts_on_one_template(spark):
    # Any two texts are 83 % alike through the template; pairs share a passage besides.
    template, rows = prose(5, 204), []
    for i in range(500):
        shared = prose(1000 + i // 2, 4) if i < 100 else prose(3000 + i, 4)
        rows.append((i, f"{template} {shared} {prose(5000 + i, 16)}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    pairs = {(r.component_id, r.doc_id) for r in near_duplicates(docs, 85).collect() if not r.kept}
    assert pairs == {(i, i + 1) for i in range(0, 100, 2)}


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    check(odd_docs, 85)
    assert near_duplicates(no_docs).count() == 0


def test_stored_documents(spark):
    check(spark.read.parquet(f"{tables('sf0.001')}/documents.parquet"), 80)
