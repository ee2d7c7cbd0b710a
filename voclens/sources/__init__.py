"""Readers and writers: Parquet tables, landed CSV exports, JSON export."""
