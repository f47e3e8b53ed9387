"""Table sources and sinks: Parquet folders, stores and databases."""
