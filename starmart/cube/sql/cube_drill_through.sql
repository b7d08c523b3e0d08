-- The lines behind the sample slice.
SELECT s.* REPLACE (coalesce(employee_key, -1) AS employee_key), c.company AS customer_company, p.product_name
FROM fact_sales s
JOIN dim_customer c ON c.customer_id = s.customer_key
JOIN dim_product p ON p.product_id = s.product_key
WHERE quarter(s.order_date) = 4 AND p.category IN ('Cordials', 'Flatbreads')
