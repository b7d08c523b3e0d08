-- The lines of both measure groups with the attributes that the cube's requests use.
WITH lines AS (
    SELECT
        'sales' AS measure_group, order_date::DATE AS day, customer_key AS party_key, employee_key, product_key,
        quantity, unit_price AS unit_value, total_revenue AS amount, discount, tax_rate, freight_cost,
        company, country_region
    FROM fact_sales JOIN dim_customer ON customer_id = customer_key
    UNION ALL
    SELECT
        'purchases', creation_date::DATE, supplier_key, employee_key, product_key,
        quantity, unit_cost, total_purchase_cost, NULL, NULL, NULL, company, country_region
    FROM fact_purchases JOIN dim_supplier ON supplier_id = supplier_key
)
SELECT
    lines.* REPLACE (coalesce(employee_key, -1) AS employee_key), year(day)::INTEGER AS year, p.product_name,
    p.category, if(e.employee_id IS NULL, 'Unknown', e.job_title) AS job_title,
    if(e.employee_id IS NULL, 'Unknown', e.last_name) AS last_name
FROM lines
JOIN dim_product p ON p.product_id = product_key
LEFT JOIN dim_employee e ON e.employee_id = employee_key
