"""Data sources and sinks: the store, plain Parquet tables, HTML page files and shared scratch space."""
