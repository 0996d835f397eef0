"""Encode and decode documents with a SentencePiece model."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.llm.texts import map_texts, quoted

MARK = "▁"  # stands for a space within pieces

# Distinct chunks that one Python worker remembers; beyond it starts a new table.
TABLE_CHUNKS = 400_000


class ChunkTable:
    """Ids of each distinct chunk: white-space marks with the characters that
    follow them, up to the next mark.

    No merge reaches over the start of a chunk when no piece has a mark after
    another character, so the ids of a text are those of its chunks in order.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        probe = " a  ﬁ Å\t b "
        self.splits = (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
                       and self.model.decode(self.model.encode(probe)) == probe)
        self.chunks = re.compile(f"{MARK}+[^{MARK}]*").findall
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def add(self, chunks: list[str]) -> None:
        # The library puts the first mark before a text by itself, but none before an empty one.
        ids = self.model.encode([c[1:] for c in chunks], num_threads=1)
        ids = [x or [self.model.piece_to_id(MARK)] for x in ids]
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks))))
        self.sizes = np.r_[self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(ids), np.int32)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with an end id, and how many each text has."""
        end = self.model.eos_id()
        if not self.splits:
            ids = [x + [end] for x in self.model.encode(texts, num_threads=1)]
            return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64)
        cut = [self.chunks(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = set(chain.from_iterable(cut))
        new = distinct.difference(self.places)
        if len(self.places) + len(new) > TABLE_CHUNKS:
            self.clear()
            new = distinct
        if new:
            self.add(list(new))
        n_chunks = np.fromiter(map(len, cut), np.int64, len(cut))
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(cut)), np.int64, n_chunks.sum())

        sizes = self.sizes[places]
        starts = (np.cumsum(self.sizes) - self.sizes)[places]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(n_chunks)]
        return np.insert(ids, ends, end), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``text`` by ``ids``, the whole text's ids followed by the end id,
    exactly as the sentencepiece library encodes it without sampling.

    Each task keeps a table of distinct chunks, encodes a chunk when it first
    meets it and joins the ids back by position; the table is bounded
    (``TABLE_CHUNKS``). A null or empty text gives the end id alone. The model is
    read where the job starts and travels with the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def work(texts: list[str]) -> list:
        found, sizes = _table(model).encode(texts)
        return [pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), found)]

    return map_texts(docs, text, f"`{ids}` array<int>", work)


def decode_ids(tokens: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, what the library's decode gives for each row's whole ``ids``
    (null ids: an empty text). A column of that name is replaced."""
    with open(model_file, "rb") as f:
        model = f.read()
    kept = [c for c in tokens.columns if c.lower() != text.lower()]
    schema = StructType([*tokens.select(*map(quoted, kept)).schema, StructField(text, StringType())])
    at = kept.index(ids)

    def run(batches):
        decode = _table(model).model.decode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                column = part.column(at)
                ends = np.cumsum(column.value_lengths().fill_null(0)).tolist()
                flat = column.flatten().to_numpy()
                texts = [decode(flat[a:b].tolist()) if a < b else "" for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return tokens.select(*map(quoted, kept)).mapInArrow(run, schema)


def token_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Round trip of every document: ``doc_id``, ``n_tokens`` and SHA-256 digests
    of its ids (decimal, joined by a space) and of the text decoded from them."""
    tokens = decode_ids(encode_texts(docs.select("doc_id", "text"), model_file), model_file)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
