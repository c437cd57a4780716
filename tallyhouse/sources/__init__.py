"""Readers and writers: Parquet extracts, CSV files, databases and tables with atomic commits."""
