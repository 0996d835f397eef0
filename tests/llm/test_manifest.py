"""The manifest equals one that plain loops build; a changed row no longer fits."""

from __future__ import annotations

import zlib
from hashlib import sha256

from feedlens.llm.manifest import tamper_report


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r, text) -> str:
    values = (r.doc_id, r.source, r.lang, r.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root of the nodes, and for each its place and siblings at every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for place, i in enumerate(run):
                for j in under[i]:
                    paths[j].append((place, [nodes[k] for k in run if k != i]))
        under = [[j for i in run for j in under[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def brute_force(docs) -> set[tuple]:
    sources = {}
    for r in docs:
        sources.setdefault(r.source, []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in order:
        rows = sorted(sources[s], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append((rows, *climb([leaf(r, r.text) for r in rows])))
    root, tops = climb([t[1] for t in trees])
    found = set()
    for (rows, subroot, paths), top in zip(trees, tops):
        for r, path in zip(rows, paths):
            path, text = path + top, r.text
            if text is not None and r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(r, text)
            for place, siblings in path:
                node = digest(*siblings[:place], node, *siblings[place:])
            proof = digest(*[s for _, siblings in path for s in siblings])
            found.add((r.doc_id, leaf(r, r.text), subroot, root, proof, node, node == root))
    return found


def check(docs, **settings) -> None:
    rows = docs.collect()
    got = tamper_report(docs, **settings).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == brute_force(rows)
    assert len({r.verified for r in got}) == (2 if len(rows) > 50 else 1)


def test_trees_of_many_sizes(spark):
    sizes = {None: 1, "a": 16, "b": 17, "c": 256, "d": 257, "e": 300, "é": 2, "": 15}
    sizes |= {f"z{i}": 1 for i in range(12)}
    rows = [(i * 7 % 5000, s, "en", f"Text {i}", i) for i, s in enumerate(x for x, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string, n_chars bigint")
    check(docs, block_levels=1)  # blocks of 16 nodes, so that small trees have several levels of them


def test_a_source_of_several_blocks(spark):
    docs = spark.range(4200).selectExpr("id AS doc_id", "'s' AS source", "'en' AS lang", "concat('Made-up ', id) AS text",
                                        "id AS n_chars")
    check(docs)


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    nobody = odd_docs.limit(1).selectExpr("CAST(NULL AS bigint) AS doc_id", "text", "lang", "source", "n_chars", "copy", "row")
    docs = odd_docs.unionAll(odd_docs.filter("doc_id = 7")).unionAll(nobody)
    got = {tuple(r) for r in tamper_report(docs).collect()}
    assert got == brute_force(docs.collect())
    assert tamper_report(no_docs).count() == 0
