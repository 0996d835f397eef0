"""Replay a stored feed the way a live one comes in: piece by piece, with stops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def deliver(feed: DataFrame, order: str, folder: str, pieces: int) -> Iterator[None]:
    """Append ``feed`` to ``folder`` in ``pieces`` consecutive ranges of ``order``,
    giving way after each. Rows with equal ``order`` come together."""
    is_time = feed.schema[order].dataType.typeName() == "timestamp"
    value = F.unix_micros(order) if is_time else F.col(order)
    cuts = feed.agg(F.percentile_approx(value, [i / pieces for i in range(1, pieces)])).first()[0] or []
    bounds = [F.timestamp_micros(F.lit(c)) if is_time else F.lit(c) for c in sorted(set(cuts))]
    for low, high in zip([None, *bounds], [*bounds, None]):
        inside = F.lit(True)
        if low is not None:
            inside &= F.col(order) > low
        if high is not None:
            inside &= F.col(order) <= high
        feed.filter(inside).write.mode("append").parquet(folder)
        yield


def replay(feed: DataFrame, order: str, folder: str, start: Callable[[DataFrame], Iterable[StreamingQuery]],
           pieces: int = 3) -> None:
    """Run a streaming job over a stored feed, stopping and resuming it between pieces.

    ``start`` gets the stream and starts the job's queries with ``availableNow``. Their
    checkpoints carry them over the stops.
    """
    for _ in deliver(feed, order, folder, pieces):
        stream = feed.sparkSession.readStream.schema(feed.schema).parquet(folder)
        for query in start(stream):
            query.awaitTermination()
