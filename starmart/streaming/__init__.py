"""Streaming jobs that update stored tables as raw rows arrive. Late-arriving rows are never dropped."""
