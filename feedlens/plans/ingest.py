"""Checkpointed ingest and consumer positions, as queries over the stored log.

``resumable_ingest`` replays the stored record log through the streaming
ingest job (checkpointed, with redelivered copies removed across
micro-batches) and returns the written table. ``offset_tracking`` gives the
rows the consumer-position job upserts into its key-value store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.aggregates import latest_offsets
from feedlens.operators.running import Running, running
from feedlens.session import checkpoint_dir
from feedlens.sinks.stores import TableStore
from feedlens.sources.replay import replay
from feedlens.sources.topics import record_log
from feedlens.streaming.jobs import ingest_readings, run_screening
from feedlens.operators.decode import RECORD_ID, decode_record_values
from feedlens.plans.common import READINGS_SQL, records

# Stored bytes the replay admits per micro-batch.
BYTES_PER_BATCH = 64 << 20


def resumable_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The readings table written by the checkpointed ingest job.

    The run writes below the session's checkpoint folder, in a folder of its
    own; the result holds each distinct record of the log exactly once.
    """
    run = f"{checkpoint_dir(spark).rstrip('/')}/ingest-{uuid.uuid4().hex}"
    stream = record_log(spark, tables, streaming=True, max_bytes_per_trigger=BYTES_PER_BATCH)
    query = ingest_readings(stream, f"{run}/readings", f"{run}/rejects", f"{run}/checkpoint",
                            available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{run}/readings").drop("batch")


def screening_abnormal_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The abnormal index as the screening job leaves it after all stored records:
    one document per event hour and running count of its abnormal readings.

    A record that is read late changes every document behind it. So the log is replayed in
    order of arrival, as its topic delivers it, in a few pieces with stops between.
    """
    run = f"{checkpoint_dir(spark).rstrip('/')}/screening-{uuid.uuid4().hex}"
    stores = [TableStore(f"{run}/{name}") for name in ("visitors", "traffic", "abnormal")]
    replay(records(spark, tables), "timestamp", f"{run}/feed", lambda log: [run_screening(
        log, f"{run}/state", f"{run}/checkpoint", f"{run}/rejects", *stores, available_now=True)])
    document = F.from_json("v", "hour string, sum bigint, max_temp int")
    return stores[-1].values(spark).select(F.col("k").alias("doc_id"), document.alias("d")).select("doc_id", "d.*")


def offset_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: the store key (topic followed by partition), the
    last offset read and the wall-clock time of the write."""
    latest = latest_offsets(records(spark, tables))
    return latest.select(
        F.concat("topic", F.col("partition").cast("string")).alias("store_key"),
        "topic", "partition", "offset", F.unix_millis(F.current_timestamp()).alias("ct"))


def topic_gap_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Unbroken ranges of offsets in each topic partition, with the records missing
    before each range, to tell lost records from redelivered ones.

    ``copies`` counts redeliveries; ``missing_before`` is null for a partition's
    first range, before which records may have expired.
    """
    place = ["topic", "partition"]
    offsets = (records(spark, tables).groupBy(*place, "offset")
               .agg(F.count("*").alias("rows"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    # Offsets of an unbroken range rise in step with their position.
    numbered = running(offsets, place, ["offset"], [Running("position", "count", F.lit(True))])
    ranges = (numbered.groupBy(*place, (F.col("offset") - F.col("position")).alias("range"))
              .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                   F.count("*").alias("records"), (F.sum("rows") - F.count("*")).alias("copies"),
                   F.min("first").alias("first_time"), F.max("last").alias("last_time")).drop("range"))
    before = running(ranges, place, ["first_offset"], [Running("previous", "max", F.col("last_offset"))], inclusive=False)
    return before.select(*place, "first_offset", "last_offset", "records", "copies",
                         (F.col("first_offset") - F.col("previous") - 1).alias("missing_before"),
                         "first_time", "last_time")


TOPIC_GAP_AUDIT_SQL = """
WITH o AS (
  SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS a, max("timestamp") AS b
  FROM reading_log GROUP BY 1, 2, 3
), g AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS g FROM o
), r AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
         CAST(sum(n) - count(*) AS BIGINT) AS copies, make_timestamp(epoch_us(min(a))) AS first_time,
         make_timestamp(epoch_us(max(b))) AS last_time
  FROM g GROUP BY topic, "partition", g
)
SELECT topic, "partition", first_offset, last_offset, records, copies,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1 AS missing_before,
       first_time, last_time
FROM r
"""


REASONS = ["null_value", "not_object", "bad_name", "bad_number"]


def feed_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and hour of arrival: records, redelivered copies, producer resends,
    usable readings and rejects by reason, to watch the feed by.

    A resend has the key and value of an earlier record of its topic. Records are reduced
    to digests first, so a payload is never moved; the first record of each digest isn't a
    resend, which leaves the others without listing them.
    """
    checkpoint_dir(spark)
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    key = F.coalesce(F.concat(F.lit("+"), F.hex("key")), F.lit("-"))
    content = F.sha2(F.concat(key.cast("binary"), F.lit(",").cast("binary"), F.col("value")), 256)
    found = (decode_record_values(records(spark, tables))
             .groupBy(*RECORD_ID, "timestamp", F.coalesce("reason", F.lit("valid")).alias("reason"), content.alias("content"))
             .agg((F.count("*") - 1).alias("copies")).checkpoint())
    firsts = (found.filter("content IS NOT NULL").groupBy("topic", "content")
              .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
              .select("topic", F.col("first.timestamp").alias("timestamp"), F.lit(1).alias("first")))
    return (found.withColumn("first", F.lit(0)).unionByName(firsts, allowMissingColumns=True)
            .groupBy("topic", hour.alias("hour"))
            .agg(F.count("offset").alias("records"), F.sum("copies").alias("copies"),
                 (F.count("content") - F.sum("first")).alias("resends"),
                 *[F.count_if(F.col("reason") == r).alias(r) for r in ("valid", *REASONS)]))


FEED_HEALTH_REPORT_SQL = READINGS_SQL + """
, judged AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour,
    CASE WHEN "value" IS NULL THEN 'null_value' WHEN o IS NULL THEN 'not_object'
         WHEN coalesce(length(s_name), 0) = 0 THEN 'bad_name'
         WHEN i_age IS NULL OR i_temp IS NULL OR i_ct IS NULL THEN 'bad_number' ELSE 'valid' END AS reason,
    "value" IS NOT NULL AND row_number() OVER (
      PARTITION BY topic, "key", "value" ORDER BY "timestamp", "partition", "offset") > 1 AS resent
  FROM fields
), rows AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS n FROM reading_log GROUP BY ALL
)
SELECT topic, make_timestamp(epoch_us(hour)) AS hour, count(*) AS records, any_value(n) - count(*) AS copies,
  count_if(resent)::BIGINT AS resends, count_if(reason = 'valid')::BIGINT AS valid,
  count_if(reason = 'null_value')::BIGINT AS null_value, count_if(reason = 'not_object')::BIGINT AS not_object,
  count_if(reason = 'bad_name')::BIGINT AS bad_name, count_if(reason = 'bad_number')::BIGINT AS bad_number
FROM judged JOIN rows USING (topic, hour) GROUP BY topic, hour
"""
