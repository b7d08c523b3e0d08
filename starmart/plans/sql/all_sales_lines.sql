SELECT 'A' AS source_system, * FROM sales_lines_a
UNION ALL
SELECT 'B', * FROM sales_lines_b
