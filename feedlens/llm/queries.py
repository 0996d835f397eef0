"""The corpus operators over stored tables, with their production settings.

Each function takes (spark, tables folder) and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    archives, divergence, labelled_pages, lines, manifest, mixing, near, pages, quality, repeats, search, tokens,
    toxicity,
)
from feedlens.tables import load


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix: sources weighted by the square root of their size."""
    return mixing.mix_sources(load(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return tokens.token_report(load(spark, folder, "documents"), piece_model())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rule and their language and source's limits."""
    return quality.quality_verdicts(load(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = search.whole_vectors(load(spark, folder, "embeddings"))
    return search.top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


# DuckDB reference: every query against every other vector.
NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS v FROM embeddings
  WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
), r AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
         vec_id, score
  FROM s
)
SELECT * FROM r WHERE rank <= 20
"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near.near_duplicates(load(spark, folder, "documents"), percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document or line has."""
    return lines.drop_repeated_lines(load(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What all documents keep when passages of 50 bytes that an earlier one has go."""
    cut = repeats.cut_repeats(load(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return toxicity.toxicity_report(load(spark, folder, "documents"), load(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return pages.page_report(load(spark, folder, "pages"), pages.train(labelled_pages.pages()))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of its language's other sources."""
    return divergence.divergence_audit(load(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What all web pages are like after a way through seekable WARC archives."""
    return archives.archive_report(load(spark, folder, "pages"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """All documents checked against their manifest, a fifth of them after a change."""
    return manifest.tamper_report(load(spark, folder, "documents"))
