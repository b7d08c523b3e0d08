-- The distinct rows of both facts and their copies, with members named by system and id instead of by key.
WITH named AS (
    SELECT dimension, member_key, struct_pack(dimension, source_system, source_id) AS member FROM member_origins
),
lines (party, party_key, employee_key, product_key, content, revenue, purchase_cost) AS (
    SELECT
        'dim_customer', customer_key, employee_key, product_key,
        to_json((order_date, quantity, unit_price::VARCHAR, discount, tax_rate, freight_cost::VARCHAR, order_status)),
        total_revenue, NULL
    FROM fact_sales
    UNION ALL
    SELECT
        'dim_supplier', supplier_key, employee_key, product_key,
        to_json((creation_date, quantity, unit_cost::VARCHAR)), NULL, total_purchase_cost
    FROM fact_purchases
)
SELECT
    [t.member, e.member, p.member] AS members, content::VARCHAR AS content, revenue, purchase_cost, count(*) AS copies
FROM lines
JOIN named t ON t.dimension = party AND t.member_key = party_key
JOIN named p ON p.dimension = 'dim_product' AND p.member_key = product_key
LEFT JOIN (SELECT * FROM named WHERE dimension = 'dim_employee') e ON e.member_key = employee_key
GROUP BY ALL
