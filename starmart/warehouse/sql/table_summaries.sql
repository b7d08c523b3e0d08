-- Size, key range and amount of the six tables.
SELECT
    'dim_product' AS table_name, count(*) AS row_count, min(product_id) AS min_key, max(product_id) AS max_key,
    NULL::DECIMAL(28,4) AS amount
FROM dim_product
UNION ALL
SELECT 'dim_customer', count(*), min(customer_id), max(customer_id), NULL FROM dim_customer
UNION ALL
SELECT 'dim_supplier', count(*), min(supplier_id), max(supplier_id), NULL FROM dim_supplier
UNION ALL
SELECT 'dim_employee', count(*), min(employee_id), max(employee_id), NULL FROM dim_employee
UNION ALL
SELECT 'fact_sales', count(*), min(1), nullif(count(*), 0), coalesce(sum(total_revenue), 0)::DECIMAL(28,4)
FROM fact_sales
UNION ALL
SELECT
    'fact_purchases', count(*), min(1), nullif(count(*), 0), coalesce(sum(total_purchase_cost), 0)::DECIMAL(28,4)
FROM fact_purchases
