"""Models trained on warehouse data: customer segments, revenue forecasts, delivery probability and categories."""
