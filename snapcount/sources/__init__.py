"""Readers and writers: Parquet tables, CSV folders and raw feed lines."""
