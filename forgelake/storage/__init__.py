"""Sinks: versioned Parquet tables, append-only datasets and their maintenance."""
