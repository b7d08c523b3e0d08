-- The revenue of each product in each order, under the system's own ids, with its month and category.
SELECT
    source_system, order_id, product_key - if(source_system = 'B', offsets.product, 0) AS product_id,
    date_trunc('month', order_date)::DATE AS month_start, category, coalesce(sum(total_revenue), 0) AS revenue
FROM kept_sales_lines
JOIN dim_product ON dim_product.product_id = product_key
JOIN key_offsets offsets ON true
GROUP BY 1, 2, 3, 4, 5
