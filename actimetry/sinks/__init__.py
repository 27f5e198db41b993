"""Sinks: Parquet datasets, CSV exports, catalog tables and topic publishing."""
