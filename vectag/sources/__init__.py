"""Readers and writers: Parquet tables, raw text dumps, media files and the index format."""
