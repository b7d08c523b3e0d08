SELECT id, product_code, product_name, category, standard_cost, list_price, reorder_level
FROM later_products
WHERE table_name = 'a_products' AND id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY id)
