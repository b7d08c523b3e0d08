SELECT b_product_id AS product_id, product_name, category_id, unit_price, reorder_level
FROM later_products
WHERE table_name = 'b_products' AND b_product_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY b_product_id)
