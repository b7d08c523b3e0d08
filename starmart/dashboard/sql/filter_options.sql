SELECT
    'year' AS filter_name, row_number() OVER (ORDER BY year)::INTEGER AS option_no, year::VARCHAR AS option_text,
    year IN (SELECT year FROM default_years) AS is_default
FROM (SELECT DISTINCT year FROM sales_view)
UNION ALL
SELECT 'category', 1, 'All', true
UNION ALL
SELECT 'category', 1 + row_number() OVER (ORDER BY category)::INTEGER, category, false
FROM (SELECT DISTINCT category FROM sales_view WHERE category IS NOT NULL)
