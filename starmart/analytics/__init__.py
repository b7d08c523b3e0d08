"""Analytics beyond the dashboard: periods, customers, products, teams, duplicates and approximate aggregates."""
