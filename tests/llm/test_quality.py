"""Counts equal a plain computation; limits follow each group's documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from feedlens.llm.quality import quality_verdicts, text_counts
from tests.conftest import tables
from tests.llm.conftest import prose


def counts(text: str) -> tuple[int, ...]:
    words, n = re.findall(r"[^\x20\x09-\x0D]+", text), 0
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    times = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + j for i in range(len(words) - 4) if times[tuple(words[i:i + 5])] > 1 for j in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text)) if words else 0
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(again)


def test_counts_of_odd_and_stored_texts(spark, odd_docs):
    stored = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    for r in [*odd_docs.collect(), *stored.collect()]:
        import numpy as np
        assert text_counts(np.frombuffer((r.text or "").encode(), np.uint8)) == counts(r.text or "")


def test_clean_documents_stay_and_junk_goes(spark):
    folder = tables("sf0.1")
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {r.quality: r.share for r in verdicts.join(labels, "doc_id").filter("n_words >= 10").groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.3


def test_junk_goes_where_it_is_common(spark):
    # Made-up texts: half of source b is full of symbols, and one text of source a repeats a passage.
    rows = [(i, prose(i, 60), "en", "a") for i in range(80)]
    rows += [(100 + i, prose(i + 100, 60).replace(" ", " ## $$ " if i % 2 else " "), "en", "b") for i in range(20)]
    rows.append((200, " ".join([prose(200, 8), prose(201, 80), prose(200, 8)]), "en", "a"))
    verdicts = quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    gone = {r.doc_id for r in verdicts.filter("NOT kept AND NOT base_failed").collect()}
    assert gone == {200, *range(101, 120, 2)}


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in quality_verdicts(odd_docs).collect()}
    assert len(rows) == 12 and not any(r.kept is None for r in rows.values())
    assert rows[0].base_failed and rows[11].base_failed and not rows[5].base_failed
    assert quality_verdicts(no_docs).count() == 0
