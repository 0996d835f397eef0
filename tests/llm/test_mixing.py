"""Repetition rates and the Poisson draws behind them."""

from __future__ import annotations

from math import exp

from pyspark.sql import functions as F

from feedlens.llm.mixing import mix_sources, poisson_steps, repetition_rates


def test_weights_give_the_shares_of_the_output(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"),
        F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    mixed = mix_sources(docs, {"rare": 1, "common": 1}).groupBy("source").count().collect()
    shares = {r.source: r["count"] / 20_000 for r in mixed}
    assert abs(shares["rare"] - 0.5) < 0.05 and abs(shares["common"] - 0.5) < 0.02


def test_steps_are_the_cumulative_distribution(spark):
    steps = spark.range(1).select(poisson_steps(F.lit(2.5)).alias("s")).first().s
    p, total = exp(-2.5), 0.0
    for k in range(20):
        total += p
        assert abs(steps[k] - total) < 1e-9
        p *= 2.5 / (k + 1)
    assert abs(steps[-1] - 1) < 1e-12


def test_small_source_beside_a_large_one(spark):
    """A mean of tens of thousands has the spread of a Poisson distribution, too."""
    docs = spark.range(24).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20, "x").otherwise(F.repeat(F.lit("y"), F.lit(250_000))).alias("text"),
                                  F.when(F.col("id") < 20, "small").otherwise("large").alias("source"))
    rate = {r.source: r.rate for r in repetition_rates(docs, {"small": 1, "large": 1}).collect()}["small"]
    counts = [r["count"] for r in mix_sources(docs, {"small": 1, "large": 1}).filter("source = 'small'").groupBy("doc_id").count().collect()]
    assert rate > 10_000 and len(counts) == 20
    assert abs(sum(counts) / 20 - rate) < 5 * (rate / 20) ** 0.5
    assert 0.3 < sum((c - rate) ** 2 for c in counts) / 20 / rate < 2.5


def test_draws_repeat_and_order_is_mixed(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"))
    first, second = ([tuple(r) for r in mix_sources(docs).collect()] for _ in range(2))
    assert sorted(first) == sorted(second)
    assert first != sorted(first) and len(set(first)) == len(first)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    rates = {r.source: r.rate for r in repetition_rates(odd_docs).collect()}
    assert set(rates) == {None, "s0", "s1", "s2"} and all(r > 0 for r in rates.values())
    mixed = mix_sources(odd_docs)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "copy"]
    assert {r.copy for r in mixed.collect()} <= set(range(1, 5000))
    assert mix_sources(odd_docs, {"s0": 1.0}).filter("source != 's0' OR source IS NULL").isEmpty()
    assert mix_sources(no_docs).count() == 0
