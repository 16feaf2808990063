"""Readers and writers for Parquet zones, CSV files, databases and incremental batch tables."""
