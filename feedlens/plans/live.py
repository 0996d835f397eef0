"""Streaming jobs run over the stored feeds, each piece by piece with stops between.

Every query replays its feed into the job that serves the live one and returns the
table that the job leaves. Feeds, state and results lie in a folder of their own below
the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.decode import READING_COLUMNS, decode_readings
from feedlens.plans.common import records
from feedlens.session import checkpoint_dir
from feedlens.sinks.outputs import print_rows, write_batch
from feedlens.sources.replay import replay
from feedlens.streaming import alarms, alerts, board, firings, sequences
from feedlens.streaming.jobs import quarantine_records
from feedlens.tables import load


def _folder(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def wage_window_firings(spark: SparkSession, tables: str) -> DataFrame:
    """Every result of every ten-second wage window: when the watermark closes it, and
    again for each late row that is still accepted."""
    run = _folder(spark, "firings")
    replay(load(spark, tables, "wage_feed"), "offset", f"{run}/feed", lambda lines: [firings.run_window_firings(
        lines, f"{run}/firings", f"{run}/state", f"{run}/rejects", f"{run}/checkpoint", available_now=True)])
    return firings.all_firings(spark, f"{run}/firings", f"{run}/state")


def fever_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """One alert per visitor and stretch of five or more feverish readings, any five
    successive ones within ten minutes."""
    run = _folder(spark, "fever")
    replay(records(spark, tables), "timestamp", f"{run}/feed", lambda log: [
        alerts.run_fever_alerts(log, f"{run}/parts", f"{run}/checkpoint", available_now=True),
        quarantine_records(log, f"{run}/rejects", f"{run}/quarantine", available_now=True)])
    return alerts.alerts(spark.read.parquet(f"{run}/parts")).select(
        "name", "first_ct", "last_ct", "raised_ct", "readings", "max_temp")


def letter_run_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of two or more adjacent readings whose name starts with a, b or c, followed by
    any next reading, all within three minutes, as they stand after the last late reading."""
    run = _folder(spark, "runs")
    is_a = F.substring("name", 1, 1).isin("a", "b", "c")
    replay(records(spark, tables), "timestamp", f"{run}/feed", lambda log: [sequences.run_consecutive_matches(
        log, is_a, f"{run}/runs", f"{run}/state", f"{run}/rejects", f"{run}/checkpoint", available_now=True)])
    return sequences.matches(*(spark.read.parquet(f"{run}/runs/{name}") for name in ("blocks", "matches")))


# Rows of each micro-batch that a preview prints.
PREVIEW_ROWS = 5


def console_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the record log and print the first readings of every micro-batch, labelled,
    to standard output while the job runs; return all labelled readings."""
    run = _folder(spark, "preview")

    def show(batch: DataFrame, batch_id: int) -> None:
        print_rows(batch.drop("label"), "readings", PREVIEW_ROWS)
        write_batch(batch, f"{run}/rows", batch_id)

    def start(log: DataFrame) -> list[StreamingQuery]:
        rows = decode_readings(log, extra=(), distinct=False).select(F.lit("readings").alias("label"), *READING_COLUMNS)
        return [rows.writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(show)
                .trigger(availableNow=True).start()]

    replay(records(spark, tables), "timestamp", f"{run}/feed", start)
    return spark.read.parquet(f"{run}/rows").drop("batch").distinct()


def live_traffic_board(spark: SparkSession, tables: str) -> DataFrame:
    """Visits, visitors and top temperature of each age band and hour at every tick of the
    clock, then the hour's final figures and later corrections."""
    run = _folder(spark, "board")
    replay(records(spark, tables), "timestamp", f"{run}/feed", lambda log: [board.run_traffic_board(
        log, f"{run}/state", f"{run}/rejects", f"{run}/checkpoint", available_now=True)])
    return board.board(*(spark.read.parquet(f"{run}/state/{name}") for name in ("counts", "visitors")))


# Owner line n is taken as known from device line 100 * n on, as neither feed has times.
DEVICE_LINES_PER_OWNER_LINE = 100


def device_alarm_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Every alarm of every device, closed or open, with the owner when it began."""
    run = _folder(spark, "alarms")
    replay(load(spark, tables, "device_owners"), "line_no", f"{run}/owner-lines", lambda lines: [alarms.track_owners(
        lines, f"{run}/owners", f"{run}/owner-checkpoint", available_now=True)], pieces=2)
    replay(load(spark, tables, "device_feed"), "seq", f"{run}/feed", lambda feed: [alarms.run_device_alarms(
        feed, f"{run}/alarms", f"{run}/state", f"{run}/rejects", f"{run}/checkpoint", available_now=True)])
    return alarms.owned_alarms(spark.read.parquet(f"{run}/alarms"), spark.read.parquet(f"{run}/owners"),
                               DEVICE_LINES_PER_OWNER_LINE)
