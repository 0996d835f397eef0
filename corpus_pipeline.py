"""Prepare a training corpus: from raw documents to token ids.

Each stage is a function of (spark, docs, tables folder) and works on all that
the stage before it kept. ``run`` writes every stage's result to the shared
checkpoint folder and goes on from there, so a lost executor never costs more
than a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import lines, mixing, near, tokens, toxicity
from feedlens.llm.queries import piece_model
from feedlens.session import checkpoint_dir
from feedlens.tables import load, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifiers, trained on this corpus, don't call toxic."""
    classifiers = toxicity.train(docs, load(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, classifiers)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that came earlier; those with nothing left go."""
    left = lines.drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.filter(~emptied).withColumn("n_chars", size.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    extra = near.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, each text closed by the end id."""
    ids = tokens.encode_texts(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    at = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    for i, (name, stage) in enumerate(STAGES):
        path = f"{at}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
