"""Grouped aggregates: final forms of the running reports, plus counters.

Every aggregate here is a ``groupBy`` with Spark's partial (map-side)
aggregation, so a hot key is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedlens.operators.routing import ABNORMAL_TEMP, age_band, event_hour


def traffic_by_band(readings: DataFrame, band: Column | None = None) -> DataFrame:
    """Visits, exact distinct visitors and highest temperature per age band."""
    band = age_band(F.col("age")) if band is None else band
    return (readings.withColumn("age_range", band)
            .groupBy("age_range")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.count_distinct("name").alias("uv"),
                 F.max("temp").alias("max_temp")))


def band_hour_traffic(readings: DataFrame, abnormal_above: int = ABNORMAL_TEMP) -> DataFrame:
    """Per age band and event hour: visits, distinct visitors, abnormal visits
    and the highest temperature."""
    return (readings.withColumn("age_range", age_band(F.col("age")))
            .withColumn("hour", event_hour(F.col("ct")))
            .groupBy("age_range", "hour")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.count_distinct("name").alias("uv"),
                 F.count_if(F.col("temp") > abnormal_above).alias("abnormal"),
                 F.max("temp").alias("max_temp")))


def abnormal_by_hour(readings: DataFrame, abnormal_above: int = ABNORMAL_TEMP) -> DataFrame:
    """Count and highest temperature of readings above ``abnormal_above`` per event hour."""
    return (readings.filter(F.col("temp") > abnormal_above)
            .withColumn("hour", event_hour(F.col("ct")))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("sum"), F.max("temp").alias("max_temp")))


def approx_visitors_by_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact visits and a HyperLogLog++ estimate of distinct names per event hour.

    The sketch has a fixed size set by ``rsd`` (relative standard deviation),
    merges across partitions and batches, and does not depend on how rows are
    split.
    """
    return (readings.withColumn("hour", event_hour(F.col("ct")))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.approx_count_distinct("name", rsd).cast("double").alias("uv_estimate")))


def profile_by_name(readings: DataFrame) -> DataFrame:
    """Final minimum age, maximum age and reading count per name."""
    return (readings.groupBy("name")
            .agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"),
                 F.count(F.lit(1)).alias("count")))


def latest_offsets(records: DataFrame) -> DataFrame:
    """Last offset seen per topic partition (the last read, not the next to read)."""
    return records.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


def distinct_members(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, e.g. the visitor set."""
    return df.select(column).distinct()


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of each exact word."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def observe_counts(df: DataFrame, name: str, **counters: Column) -> tuple[DataFrame, Observation]:
    """Attach named counters that are reported when an action on ``df`` ends.

    The counters ride along with the job itself, so no second pass over the
    data is needed. Returns the observed frame and the ``Observation`` whose
    ``get`` holds the totals after the action.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[c.alias(k) for k, c in counters.items()])
    return observed, obs
