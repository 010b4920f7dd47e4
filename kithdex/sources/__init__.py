"""Readers and writers: text files, their line formats, and Parquet tables."""
