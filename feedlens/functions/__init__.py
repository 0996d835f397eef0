"""Column functions (JVM-side expressions) for JSON, text, time and hashing."""
