"""feedlens: stream analytics on Spark for sensor and event feeds.

The library decodes raw message records, enriches them from lookup and
range-rule tables, keeps running totals and visitor counts, aggregates over
tumbling, sliding, session and count windows, detects event patterns and
anomaly episodes, and writes results to files, message topics, key-value
stores and search indexes.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so the same code serves batch tables and, where Spark allows,
Structured Streaming.
"""

__version__ = "0.1.0"
