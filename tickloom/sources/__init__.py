"""Readers and writers: input tables, versioned Parquet tables and per-series CSV files."""
