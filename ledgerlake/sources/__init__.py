"""Readers and writers for exports, CSV files, Parquet tables, databases and the shared scratch directory."""
