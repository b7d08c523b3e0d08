-- The sales lines that reach the fact, still with their system and order.
SELECT * FROM all_sales_lines
WHERE order_date IS NOT NULL
    AND customer_key IN (SELECT customer_id FROM dim_customer)
    AND product_key IN (SELECT product_id FROM dim_product)
