"""Per-document text work inside tasks: bounded slices, bytes and word hashes.

Words are maximal runs of bytes other than the six ASCII white-space bytes. Hashes
are 64-bit and depend on content only, so equal strings agree in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Text bytes worked on at once in a task; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20

# Odd multiplier of the polynomial hash, its inverse modulo 2**64, and a random
# value for each byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def map_texts(docs: DataFrame, text: str, fields: str,
              work: Callable[[list], list], as_bytes: bool = False) -> DataFrame:
    """Replace column ``text`` by the columns ``fields`` (a DDL string) that
    ``work`` computes from the texts of one slice; see ``each`` for functions of
    one text.

    ``work`` gets strings, or uint8 arrays with ``as_bytes``; a null text is an
    empty one. The other columns of ``docs`` are carried along; a carried column
    that has the name of a new one is dropped.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    carried = [c for c in docs.columns if c != text and c.lower() not in names]
    schema = StructType([*docs.select(*map(quoted, carried)).schema, *new])
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                column = part.column(part.num_columns - 1)
                made = work(list(byte_rows(column)) if as_bytes else column.to_pylist())
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    chosen = docs.select(*map(quoted, carried), F.coalesce(quoted(text), F.lit("")).alias(text))
    return chosen.mapInArrow(run, schema)


def each(describe: Callable[..., tuple]) -> Callable[[list], list]:
    """Turn a function from one text to a tuple into one from texts to columns."""
    return lambda texts: list(zip(*map(describe, texts)))


def quoted(name: str):
    """The column called ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose last column has about ``size`` bytes."""
    offsets = _offsets(batch.column(batch.num_columns - 1))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def _offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    every = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return every[column.offset:column.offset + len(column) + 1].astype(np.int64)


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying them."""
    if len(column) == 0:
        return
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    offsets = _offsets(column).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield data[start:end]


class _Powers:
    """Powers of a 64-bit multiplier, extended when a longer text arrives."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) <= n:
            steps = np.full(max(n + 1, 2 * len(self.values)), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHashes:
    """Content hashes of any spans of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _UP.upto(n)[:n], out=self.sums[1:])
        self.down = _DOWN.upto(n)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts]
                     + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` values, in order."""
        n = len(self.sums) - width
        if n <= 0:
            return np.empty(0, np.uint64)
        return mixed((self.sums[width:] - self.sums[:n]) * self.down[:n] + np.uint64(width))


def of_bytes(data: np.ndarray) -> SpanHashes:
    return SpanHashes(_BYTE_VALUES[data])


def word_spans(data: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the text; ``between`` tells for each byte
    value whether it separates words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(data)
    return of_bytes(data).of(starts, ends)


def shingle_set(data: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z in lower case.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = word_hashes(_LOWER[data])
    if len(words) == 0:
        return words
    return np.unique(SpanHashes(words).windows(min(width, len(words))))
