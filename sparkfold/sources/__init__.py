"""Scans and sinks: Parquet tables, CSV files and text, collection writes."""
