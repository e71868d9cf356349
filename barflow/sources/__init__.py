"""Data sources and sinks: explicit schemas, landed inputs and the Parquet store."""
