"""Running aggregates equal a brute-force computation on random tables with a
hot key, null keys, null values, ties in the leading order column and
several block counts."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators.running import Running, first_occurrence_count, running


def random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    rows = []
    for i in range(n):
        t = rng.randint(0, 50)            # many ties in the leading column
        v = None if rng.random() < 0.1 else rng.randint(-20, 20)
        rows.append((rng.choice(keys), t, i, v, rng.choice("xyzw")))
    return rows


def brute(rows, inclusive: bool, descending: bool):
    df = pd.DataFrame(rows, columns=["k", "t", "id", "v", "item"])
    df = df.sort_values(["t", "id"], ascending=not descending)
    out = {}
    for _, g in df.groupby(df["k"].fillna("<null>"), sort=False):
        seen: list = []
        for row in g.itertuples():
            window = seen + [row] if inclusive else list(seen)
            vals = [r.v for r in window if not pd.isna(r.v)]
            out[row.id] = (
                sum(vals) if vals else (0 if window else 0),
                sum(1 for r in window if not pd.isna(r.v) and r.v > 0),
                min(vals) if vals else None,
                max(vals) if vals else None,
                vals[0] if vals else None,
                vals[-1] if vals else None,
            )
            seen.append(row)
    return out


@pytest.mark.parametrize("seed,blocks,inclusive,descending", [
    (1, 1, True, False), (2, 3, True, False), (3, 5, False, False), (4, 4, True, True),
    (5, 2, False, True),
])
def test_running_matches_brute_force(spark, seed, blocks, inclusive, descending):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long, item string")
    aggs = [Running("s", "sum", F.col("v")), Running("c", "count", F.col("v") > 0),
            Running("mn", "min", F.col("v")), Running("mx", "max", F.col("v"))]
    if not descending:
        aggs += [Running("f", "first", F.col("v")), Running("l", "last", F.col("v"))]
    out = running(df, ["k"], ["t", "id"], aggs, inclusive=inclusive, blocks=blocks,
                  descending=descending).collect()
    expected = brute(rows, inclusive, descending)
    for r in out:
        e = expected[r.id]
        got = (r.s if r.s is not None else 0, r.c, r.mn, r.mx)
        assert got == (e[0], e[1], e[2], e[3]), r
        if not descending:
            assert (r.f, r.l) == (e[4], e[5]), r


@pytest.mark.parametrize("seed,blocks", [(7, 1), (8, 6)])
def test_distinct_so_far_matches_brute_force(spark, seed, blocks):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long, item string")
    out = {r.id: r.uv for r in first_occurrence_count(
        df, ["k"], ["item"], ["t", "id"], name="uv", blocks=blocks).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v", "item"]).sort_values(["t", "id"])
    for _, g in pdf.groupby(pdf["k"].fillna("<null>"), sort=False):
        seen = set()
        for row in g.itertuples():
            seen.add(row.item)
            assert out[row.id] == len(seen)


def test_outlier_does_not_collapse_blocks(spark):
    # Made-up times: one far-future row among evenly spread ones.
    rows = [(i, i * 1_000) for i in range(2_000)] + [(2_000, 10**15)]
    df = spark.createDataFrame(rows, "id long, t long")
    from feedlens.operators.running import with_blocks
    sizes = [r["count"] for r in with_blocks(df, ["t"], blocks=4).groupBy("_block").count().collect()]
    assert max(sizes) <= 0.1 * len(rows)
    out = running(df, [], ["t"], [Running("n", "count", F.lit(True))], blocks=4)
    assert sorted(r.n for r in out.collect()) == list(range(1, len(rows) + 1))
