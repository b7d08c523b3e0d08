SELECT fact_name, party_column AS key_column, party_key AS key_value, count(*) AS line_count
FROM judged_order_lines WHERE unknown_party GROUP BY ALL
UNION ALL
SELECT fact_name, 'employee_key', employee_key, count(*) FROM judged_order_lines WHERE unknown_employee GROUP BY ALL
UNION ALL
SELECT fact_name, 'product_key', product_key, count(*) FROM judged_order_lines WHERE unknown_product GROUP BY ALL
