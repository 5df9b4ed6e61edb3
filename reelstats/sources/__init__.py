"""Readers and writers: parquet tables, tab-separated text and rating files."""
