"""Readers and writers: Parquet tables, CSV files, drop-file feeds and catalog tables."""
