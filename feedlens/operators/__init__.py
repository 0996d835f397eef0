"""DataFrame -> DataFrame operators: decoding, routing, lookups, aggregates,
running reports, windows, patterns and partitioning."""
