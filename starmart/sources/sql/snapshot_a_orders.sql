SELECT order_id, employee_id, customer_id, order_date, shipping_fee, status_id
FROM later_orders
WHERE table_name = 'a_orders' AND order_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id)
