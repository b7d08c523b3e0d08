SELECT id, order_id, product_id, quantity, unit_price, discount
FROM later_lines
WHERE table_name = 'a_order_details'
