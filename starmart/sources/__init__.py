"""Data sources and sinks: Parquet landing tables, CSV exports, SQL databases and stored tables."""
