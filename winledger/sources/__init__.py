"""Data sources and sinks: landing files, Parquet tables and shared scratch storage."""
