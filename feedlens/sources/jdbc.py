"""Database tables through JDBC: one declared-type query, or an inferred
shape with optional parallel range reads.

The connection URL and credentials are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared row type of the temperature rule table.
RULES_SCHEMA = "id STRING, min_temp INT, max_temp INT, classify STRING"


def scan_query(spark: SparkSession, url: str, query: str, schema: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run one query and type its columns by ``schema`` (``customSchema``)."""
    reader = (spark.read.format("jdbc").option("url", url).option("query", query)
              .option("customSchema", schema))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def scan_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a table once with the row shape from the result metadata.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that together return every row once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 1))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def rules(spark: SparkSession, url: str, table: str = "temp_classify",
          properties: dict[str, str] | None = None) -> DataFrame:
    """The temperature rule table through one typed query."""
    return scan_query(spark, url, f"SELECT id, min_temp, max_temp, classify FROM {table}",
                      RULES_SCHEMA, properties)
