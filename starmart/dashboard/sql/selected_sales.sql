-- The sales lines under the default choice of filters.
SELECT * FROM sales_view WHERE year IN (SELECT year FROM default_years)
