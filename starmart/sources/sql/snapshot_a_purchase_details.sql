SELECT purchase_line_id AS id, purchase_order_id, product_id, quantity, unit_cost
FROM later_lines
WHERE table_name = 'a_purchase_details'
