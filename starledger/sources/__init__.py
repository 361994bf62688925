"""Data sources and sinks: Parquet directories, raw files and the catalog."""
