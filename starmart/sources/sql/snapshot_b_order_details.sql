SELECT b_order_id AS order_id, b_product_id AS product_id, unit_price, quantity, discount
FROM later_lines
WHERE table_name = 'b_order_details'
