"""Word counting over free-text lines, and raw line scans of text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import split_tokens
from feedlens.operators.aggregates import word_counts
from feedlens.sinks.outputs import write_csv
from feedlens.tables import load

# Rows generated per task when a word's running counts are spelled out.
COUNTS_PER_CHUNK = 100_000


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return lines.select("line_no", F.posexplode(split_tokens(F.col("line"))).alias("_p", "word")) \
                .select("line_no", (F.col("_p") + 1).cast("int").alias("pos"), "word")


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each text line, split on runs of whitespace or commas."""
    return tokens(load(spark, tables, "text_lines"))


# DuckDB reference of the tokens of each line.
TOKENIZE_SQL = """
WITH t AS (
  SELECT line_no, unnest(regexp_split_to_array(line, '[,\\x20\\t\\n\\x0B\\f\\r]+')) AS word,
         generate_subscripts(regexp_split_to_array(line, '[,\\x20\\t\\n\\x0B\\f\\r]+'), 1) AS i
  FROM text_lines
)
SELECT line_no, CAST(row_number() OVER (PARTITION BY line_no ORDER BY i) AS INTEGER) AS pos, word
FROM t WHERE length(word) > 0
"""


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each exact word over all lines."""
    return word_counts(tokenize(spark, tables))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(line, '[,\\x20\\t\\n\\x0B\\f\\r]+')) AS word FROM text_lines)
WHERE length(word) > 0 GROUP BY word
"""


def word_count_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Every running (word, count) pair of a word count in token order.

    A word seen n times emits the counts 1..n, so the pairs follow from the
    final counts. Large counts are spelled out in chunks spread over tasks,
    so a dominant word does not land in one task.
    """
    counts = word_count(spark, tables)
    chunk = COUNTS_PER_CHUNK
    chunks = counts.select(
        "word", "count",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / chunk).cast("bigint")))
        .alias("_c"))
    spread = chunks.repartition("word", "_c")
    first = F.col("_c") * chunk + 1
    last = F.least(F.col("count"), (F.col("_c") + 1) * chunk)
    return spread.select("word", F.explode(F.sequence(first, last)).alias("count"))


WORD_COUNT_TO_CSV_SQL = """
WITH c AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(line, '[,\\x20\\t\\n\\x0B\\f\\r]+')) AS word FROM text_lines)
  WHERE length(word) > 0 GROUP BY word)
SELECT word, unnest(generate_series(1, n)) AS count FROM c
"""


def write_word_counts(spark: SparkSession, tables: str, path: str) -> None:
    """Write every updated (word, count) pair as headerless CSV to a new folder."""
    write_csv(word_count_to_csv(spark, tables), path, mode="error")


def scan_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of the three text feeds with its source and position."""
    parts = [
        load(spark, tables, "device_owners").select(F.lit("device_owners").alias("source"),
                                                    F.col("line_no").alias("pos"), "line"),
        load(spark, tables, "device_feed").select(F.lit("device_feed").alias("source"),
                                                  F.col("seq").alias("pos"), "line"),
        load(spark, tables, "text_lines").select(F.lit("text_lines").alias("source"),
                                                 F.col("line_no").alias("pos"), "line"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCAN_TEXT_SQL = """
SELECT 'device_owners' AS source, line_no AS pos, line FROM device_owners
UNION ALL SELECT 'device_feed', seq, line FROM device_feed
UNION ALL SELECT 'text_lines', line_no, line FROM text_lines
"""
