"""Readers and writers for export files, merged CSV files, Parquet tables and stored results."""
