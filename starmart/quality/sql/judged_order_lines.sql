-- The unrepaired lines of both facts, with a flag for each key that is an orphan.
WITH lines AS (
    SELECT
        'sales' AS fact_name, 'customer_key' AS party_column, customer_key AS party_key, employee_key, product_key,
        customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_id FROM dim_customer) AS unknown_party
    FROM all_sales_lines
    UNION ALL
    SELECT
        'purchases', 'supplier_key', supplier_key, employee_key, product_key,
        supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT supplier_id FROM dim_supplier)
    FROM purchase_lines
)
SELECT
    *,
    employee_key IS NOT NULL AND employee_key NOT IN (SELECT employee_id FROM listed_employees) AS unknown_employee,
    product_key IS NOT NULL AND product_key NOT IN (SELECT product_id FROM dim_product) AS unknown_product
FROM lines
