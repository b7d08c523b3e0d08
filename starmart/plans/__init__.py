"""Lazy query plans that transform raw exports into the star schema and its views, without writing warehouse tables."""
