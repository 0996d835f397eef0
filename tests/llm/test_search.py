"""Exact top-k search against a brute-force ranking."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest

from feedlens.llm import queries, search
from tests.conftest import duck, normalise, tables


@pytest.mark.parametrize("width,n", [(3, 40), (16, 300), (1, 5)])
def test_equals_brute_force(spark, monkeypatch, width, n):
    monkeypatch.setattr(search, "BLOCK_ROWS", 64)
    monkeypatch.setattr(search, "QUERY_ROWS", 16)
    r = np.random.default_rng(width)
    rows = [(i, [float(x) for x in r.normal(size=width).round(1)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(30)]  # many ties
    rows += [(1000, None), (1001, [1.0] * (width - 1) + [None]), (1002, [float("nan")] * width), (1003, [])]
    vectors = search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = search.top_k(vectors, vectors.filter("vec_id % 5 = 0"), k=7).collect()
    whole = {i: [floor(64 * float(np.float32(x))) for x in v] for i, v in rows if i < 1000}
    expected = []
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, found)) == expected


def test_no_vectors(spark):
    none = search.whole_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert search.top_k(none, none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_vectors_equal_reference_sql(spark, folder):
    found = queries.nearest_vectors(spark, tables(folder)).collect()
    assert normalise(found) == normalise(duck(tables(folder)).execute(queries.NEAREST_VECTORS_SQL).fetchall())
