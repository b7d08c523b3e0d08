"""Report tables for the sales dashboard: KPIs, revenue, freight tax and delivery."""
