"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Few texts are confirmed as toxic, and what isn't confirmed isn't thereby clean. So
unlabelled text serves as what it is, a mixture: the risk on clean text is the
risk on unlabelled text less the share that toxic text has in it, and where that
estimate falls below zero, which only overfitting does, it is pushed back up
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import map_texts, of_bytes, quoted, word_spans

BUCKETS = 1 << 18
PREFIXES = (5, 7)  # bytes of a word's beginning that count as features too

FEATURES = 200  # that a classifier weighs

# All classifiers learn from the same toxic examples, at most so many, and each from
# its own sample of unlabelled text.
CLASSIFIERS, POSITIVES, UNLABELLED = 4, 1500, 3000

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of a lower-case text, and their weights.

    A weight grows with the logarithm of the count, not with the text's length, so
    a few telling words count as much in a long text as in a short one.
    """
    starts, ends = word_spans(data, _BETWEEN)
    hashes = of_bytes(data)
    found = [hashes.of(starts, ends)]
    for length in PREFIXES:
        long = ends - starts > length
        found.append(hashes.of(starts[long], starts[long] + length) + np.uint64(length))
    buckets, counts = np.unique(np.concatenate(found) % np.uint64(BUCKETS), return_counts=True)
    return buckets.astype(np.int64), np.log1p(counts)


@dataclass
class Classifier:
    """A linear score and the logistic function."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray) -> float:
        buckets, values = features(data)
        return float(1 / (1 + np.exp(-np.clip(self.weights[buckets] @ values + self.bias, -30, 30))))


def telling(positive: list[tuple], unlabelled: list[tuple], most: int = FEATURES) -> np.ndarray:
    """The features that speak most for toxic text: weight in the positive examples
    times the logarithm of how much denser they are there than in unlabelled text."""
    def weight(rows: list[tuple]) -> np.ndarray:
        return np.bincount(np.concatenate([b for b, _ in rows]), np.concatenate([v for _, v in rows]), BUCKETS)

    here, there = weight(positive), weight(unlabelled)
    gain = here * np.log(np.maximum((here / len(positive)) / ((there + 1) / len(unlabelled)), 1))
    best = np.argsort(-gain, kind="stable")[:most]
    return best[gain[best] > 0]


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 200, rate: float = 0.1, decay: float = 0.01) -> Classifier:
    """Minimise the non-negative risk of a linear classifier with logistic loss.

    ``prior`` is the share of toxic texts among the unlabelled ones.
    """
    known, mixed = [features(t) for t in positive], [features(t) for t in unlabelled]
    used = telling(known, mixed)
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))
    values = np.zeros((len(known) + len(mixed), len(used)), np.float32)
    for row, (buckets, weight) in zip(values, [*known, *mixed]):
        at = column[buckets]
        row[at[at >= 0]] = weight[at >= 0]

    is_positive = np.arange(len(values)) < len(known)
    share = np.where(is_positive, 1 / len(known), 1 / len(mixed))
    clean = share * np.where(is_positive, -prior, 1.0)  # weights of the estimated risk on clean text
    weights, bias = np.zeros(len(used)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        margin = np.clip(values @ weights + bias, -30, 30)
        probability = 1 / (1 + np.exp(-margin))
        slope = clean * probability
        if (clean * np.logaddexp(0, margin)).sum() >= 0:
            slope = slope - np.where(is_positive, prior * share * (1 - probability), 0.0)
        else:
            slope = -slope
        gradient = np.r_[values.T @ slope + decay * prior * weights, slope.sum()]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights
    return Classifier(full, float(bias))


def is_held_out(key: Column) -> Column:
    """Documents whose labels are never learned from: a quarter, by a checksum of the id."""
    return F.crc32(key.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> list[Classifier]:
    """CLASSIFIERS classifiers, each fitted in a task of its own.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Held-out rows and
    null labels are left out. Texts labelled toxic are the positive examples;
    the unlabelled ones are drawn from all documents, and their labels aren't
    looked at. The class prior is the toxic share of the labelled rows. Without
    any toxic example there are no classifiers.
    """
    learned = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    counts = learned.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not counts.toxic:
        return []
    prior = min(max(counts.toxic / counts.n, 0.001), 0.9)
    draw = F.xxhash64("doc_id", F.lit(3))
    usable = docs.filter(~is_held_out(F.col("doc_id")) & F.col("text").isNotNull()).select("doc_id", "text")

    def sample(rows: DataFrame, size: int, toxic: bool, parts: Column) -> DataFrame:
        ids = rows.select("doc_id").orderBy(draw, "doc_id").limit(size)
        return usable.join(F.broadcast(ids.distinct()), "doc_id").select(
            F.explode(parts).alias("part"), F.lit(toxic).alias("toxic"), F.lower("text").alias("text"))

    every = F.sequence(F.lit(0).cast("bigint"), F.lit(CLASSIFIERS - 1).cast("bigint"))
    chosen = sample(learned.filter("toxic = 1"), POSITIVES, True, every).union(
        sample(usable, CLASSIFIERS * UNLABELLED, False, F.array(F.pmod(draw, F.lit(CLASSIFIERS)))))

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["toxic", "text"])
        texts = [np.frombuffer(t.encode(), np.uint8) for t in rows["text"]]
        toxic = rows["toxic"].to_numpy(bool)
        if not toxic.any() or toxic.all():
            return pd.DataFrame({"weights": [], "bias": []})
        fitted = fit([t for t, y in zip(texts, toxic) if y], [t for t, y in zip(texts, toxic) if not y], prior)
        return pd.DataFrame({"weights": [fitted.weights.tobytes()], "bias": [fitted.bias]})

    fitted = chosen.groupBy("part").applyInPandas(work, "weights binary, bias double").collect()
    return [Classifier(np.frombuffer(r.weights, np.float32), r.bias) for r in fitted]


def score_documents(docs: DataFrame, classifiers: list[Classifier], text: str = "text", score: str = "score") -> DataFrame:
    """Replace ``text`` by ``score``, from 0 to 1 and higher for likelier toxicity.

    The classifiers' log odds are averaged. Whole texts are scored; null and empty
    ones get the score that the text without words has. Without classifiers every
    score is 0. Other columns are carried along.
    """
    weights = np.mean([c.weights for c in classifiers], axis=0).astype(np.float32) if classifiers else None
    bias = float(np.mean([c.bias for c in classifiers])) if classifiers else 0.0
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def work(texts: list) -> list:
        if shared.value is None:
            return [[0.0] * len(texts)]
        model = Classifier(shared.value, bias)
        return [[model.score(t) for t in texts]]

    return map_texts(docs.withColumn(text, F.lower(quoted(text))), text, f"`{score}` double", work, as_bytes=True)


def toxicity_report(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``least`` on) of every document."""
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= least).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, classifiers: list[Classifier], least: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, with all their columns."""
    score = "score"
    while score in (c.lower() for c in docs.columns):
        score += "_"
    scored = score_documents(docs.withColumn(score, quoted(text)), classifiers, text=score, score=score)
    return scored.filter(quoted(score) < least).select(*map(quoted, docs.columns))
