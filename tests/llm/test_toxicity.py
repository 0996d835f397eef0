"""The classifier tells held-out toxic texts from others."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.llm import toxicity
from tests.conftest import tables


def test_held_out_documents(spark):
    folder = tables("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    report = toxicity.toxicity_report(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    judged = report.filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in judged}
    found, wrong = n.get((1, 1), 0), n.get((0, 1), 0)
    assert found / (found + n.get((1, 0), 0)) > 0.9
    assert wrong / (wrong + n.get((0, 0), 0)) < 0.03


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, int(i in (3, 6))) for i in range(12)] + [(50, None)], "doc_id bigint, toxic int")
    classifiers = toxicity.train(odd_docs, labels)
    rows = toxicity.score_documents(odd_docs, classifiers).collect()
    assert len(rows) == 12 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(odd_docs, classifiers, least=2.0).columns == odd_docs.columns
    assert toxicity.drop_toxic(odd_docs, classifiers, least=2.0).count() == 12
    assert toxicity.train(odd_docs, labels.filter("toxic = 0")) == []
    assert toxicity.score_documents(odd_docs, []).filter("score != 0").isEmpty()
    assert toxicity.toxicity_report(no_docs, labels).count() == 0


def test_labels_of_held_out_rows_change_nothing(spark, odd_docs):
    labels = spark.createDataFrame([(i, int(i in (3, 6))) for i in range(12)], "doc_id bigint, toxic int")
    other = labels.withColumn("toxic", F.when(toxicity.is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    a, b = ([(c.bias, c.weights.tolist()) for c in toxicity.train(odd_docs, x)] for x in (labels, other))
    assert sorted(a) == sorted(b)
