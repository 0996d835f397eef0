"""Query plans over the stored tables: each takes (spark, tables folder)."""
