"""Readers and writers: Parquet tables, page archives and per-district CSV files."""
