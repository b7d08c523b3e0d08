SELECT
    row_number() OVER (ORDER BY order_date, customer_key, employee_key NULLS LAST, product_key) AS sales_key,
    customer_key, employee_key, product_key
FROM fact_sales
