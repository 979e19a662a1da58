"""Data sources: Parquet tables, text files and message topics."""
