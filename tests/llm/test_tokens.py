"""Chunk-wise encoding equals the sentencepiece library on whole texts."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.queries import piece_model
from feedlens.llm.tokens import ChunkTable, decode_ids, encode_texts

MODEL = piece_model(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as f:
        return ChunkTable(f.read())


PARTS = st.sampled_from([" ", "   ", "▁", "a", "the", "ing", "\n", "\t", "\x00", "é", "漢", "😀", "<s>", "</s>", "<0x41>", "12", "."])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=1, max_size=4))
def test_ids_equal_the_library(table, texts):
    ids, sizes = table.encode(texts)
    assert ids.tolist() == [i for t in texts for i in table.model.encode(t, add_eos=True)]
    assert sizes.tolist() == [len(table.model.encode(t, add_eos=True)) for t in texts]


def test_a_full_table_starts_anew(table, monkeypatch):
    monkeypatch.setattr("feedlens.llm.tokens.TABLE_CHUNKS", 3)
    for text in ("one two three", "four five", "one two three four"):
        assert table.encode([text])[0].tolist() == table.model.encode(text, add_eos=True)


def test_round_trip_of_odd_rows(table, odd_docs, no_docs):
    rows = decode_ids(encode_texts(odd_docs, MODEL), MODEL).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in rows:
        ids = table.model.encode(texts[r.doc_id], add_eos=True)
        assert r.ids == ids and r.text == table.model.decode(ids)
    assert len(rows) == len(texts)
    assert decode_ids(encode_texts(no_docs, MODEL), MODEL).count() == 0
