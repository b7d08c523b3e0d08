"""Incremental deliveries: many small CSV files with varying headers, each stored as a string in one row."""
