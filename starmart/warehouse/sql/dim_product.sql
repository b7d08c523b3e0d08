SELECT
    id AS product_id, product_code, product_name, category, read_number(standard_cost) AS standard_cost,
    read_number(list_price) AS list_price, read_count(reorder_level) AS reorder_level
FROM a_products
UNION ALL
SELECT
    p.product_id + (SELECT product FROM key_offsets), '', p.product_name, c.label, 0,
    read_number(p.unit_price), read_count(p.reorder_level)
FROM b_products p
LEFT JOIN code_lists c ON c.code = p.category_id AND c.list_name = 'category'
