"""Readers and writers: Parquet tables, delimited text and model folders."""
