SELECT DISTINCT year FROM sales_view ORDER BY year DESC LIMIT 3
