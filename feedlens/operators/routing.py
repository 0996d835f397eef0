"""Row-wise projections, tagging and merging of reading streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import HOUR, format_epoch_ms

# Age band codes: "01" below the old-age limit, "02" from it on.
YOUNG_BAND = "01"
OLD_BAND = "02"
OLD_AGE = 60
ABNORMAL_TEMP = 37


def age_band(age: Column, old_age: int = OLD_AGE) -> Column:
    """``"01"`` when age is below ``old_age``, else ``"02"``."""
    return F.when(age < old_age, F.lit(YOUNG_BAND)).otherwise(F.lit(OLD_BAND))


def event_hour(ct: Column) -> Column:
    """Event hour ``yyyyMMddHH`` (UTC) of epoch milliseconds."""
    return format_epoch_ms(ct, HOUR)


def widen(readings: DataFrame, old_age: int = OLD_AGE) -> DataFrame:
    """Add ``age_range`` and ``format_ct`` (event hour text) to each reading."""
    return readings.withColumn("age_range", age_band(F.col("age"), old_age)) \
                   .withColumn("format_ct", event_hour(F.col("ct")))


def tag_outputs(readings: DataFrame, old_age: int = OLD_AGE,
                abnormal_above: int = ABNORMAL_TEMP) -> DataFrame:
    """One row per reading and tag: every reading is ``main``; it is also
    ``old`` when ``age >= old_age`` and ``abnormal`` when ``temp > abnormal_above``.

    Tags may overlap. Expressed as an ``explode`` of a tag array, so one scan
    feeds all outputs; ``write_tagged`` writes each tag to its own folder.
    """
    tags = F.array_compact(F.array(
        F.lit("main"),
        F.when(F.col("age") >= old_age, F.lit("old")),
        F.when(F.col("temp") > abnormal_above, F.lit("abnormal"))))
    return readings.withColumn("tag", F.explode(tags))


def write_tagged(tagged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each tag of ``tag_outputs`` to its own folder ``tag=<tag>``."""
    tagged.write.mode(mode).partitionBy("tag").parquet(path)


def union_all(*frames: DataFrame) -> DataFrame:
    """Multiset union by column name; duplicates are kept."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def connect(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_default: Column | None = None, right_default: Column | None = None,
            n: str = "n", s: str = "s") -> DataFrame:
    """Bring two differently typed streams to one shape ``(key, n, s)``.

    The left side supplies ``n`` and takes ``left_default`` for ``s``; the
    right side supplies ``s`` and takes ``right_default`` for ``n``. Rows are
    never matched.
    """
    left_default = F.lit("nothing") if left_default is None else left_default
    right_default = F.lit(-1) if right_default is None else right_default
    a = left.select(F.col(key), F.col(left_value).alias(n), left_default.cast("string").alias(s))
    b = right.select(F.col(key), right_default.cast(a.schema[n].dataType).alias(n),
                     F.col(right_value).cast("string").alias(s))
    return a.unionByName(b)
