"""Spark session defaults and shared-folder settings used by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time formatting, adaptive
# execution for runtime re-planning and skew splitting, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "feedlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied.

    ``master`` is left to the cluster launcher when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_CHECKPOINTS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. On a
    cluster it must be set to a folder every executor can reach, and a missing
    setting is an error. A local-mode session (one machine, where every
    executor sees the same disk) without the setting gets a fresh folder of its
    own for the life of the session.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
        key = id(spark.sparkContext)
        if key not in _LOCAL_CHECKPOINTS:
            import tempfile
            _LOCAL_CHECKPOINTS[key] = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
        value = _LOCAL_CHECKPOINTS[key]
    spark.sparkContext.setCheckpointDir(value)
    return value


def default_blocks(spark: SparkSession) -> int:
    """Number of ordered blocks used by the running (prefix) operators.

    Follows the session's shuffle partition count, which a cluster sizes to
    its data volume, so each block stays a bounded slice of the input.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
