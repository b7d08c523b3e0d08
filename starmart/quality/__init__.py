"""Data quality: what the load would reject, repair or silently lose, and why."""
