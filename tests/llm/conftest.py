"""Rows that tests of the corpus operators share; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string, row string"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdegiklmnoprstu") for _ in range(r.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty and blank texts, one very long one, equal rows,
    control and multi-byte characters, and columns named like the operators' own."""
    long = "\n".join(prose(i, 60) for i in range(400))
    texts = [
        None, "", " \t\n ", "One", "é ü 漢字 😀 \x00 end", long, prose(1, 80), prose(1, 80), prose(1, 79) + " other",
        "\n".join([prose(2, 30), prose(3, 30)]), "\n".join([prose(4, 20), prose(2, 30) + " more"]), "a " * 300,
    ]
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
