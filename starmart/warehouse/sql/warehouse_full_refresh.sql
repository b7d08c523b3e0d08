WITH checked (table_name, source_rows, prepared_rows, bad_rows) AS (
    SELECT
        'dim_product', (SELECT count(*) FROM a_products) + (SELECT count(*) FROM b_products), count(*),
        count(*) FILTER (length(product_code) > 50 OR length(product_name) > 100 OR length(category) > 50)
    FROM dim_product
    UNION ALL
    SELECT
        'dim_customer', (SELECT sum(row_count) FROM export_inventory WHERE export_name = 'Customers'), count(*),
        count(*) FILTER (list_max([length(t) FOR t IN [company, first_name, last_name, city, country_region]]) > 50)
    FROM dim_customer
    UNION ALL
    SELECT
        'dim_supplier', (SELECT sum(row_count) FROM export_inventory WHERE export_name = 'Suppliers'), count(*),
        count(*) FILTER (list_max([length(t) FOR t IN [company, first_name, last_name, city, country_region]]) > 50)
    FROM dim_supplier
    UNION ALL
    SELECT
        'dim_employee', (SELECT sum(row_count) FROM export_inventory WHERE export_name = 'Employees'), count(*),
        count(*) FILTER (list_max([length(t) FOR t IN [company, first_name, last_name, job_title]]) > 50)
    FROM dim_employee
    UNION ALL
    SELECT
        'fact_sales', (SELECT count(*) FROM a_order_details) + (SELECT count(*) FROM b_order_details), count(*),
        count(*) FILTER (total_revenue IS NULL OR length(order_status) > 50)
    FROM fact_sales
    UNION ALL
    SELECT
        'fact_purchases', (SELECT count(*) FROM a_purchase_details), count(*),
        count(*) FILTER (total_purchase_cost IS NULL)
    FROM fact_purchases
)
SELECT
    table_name, source_rows::BIGINT AS source_rows, prepared_rows, bad_rows,
    CASE WHEN sum(bad_rows) OVER () > 0 THEN 'blocked' WHEN prepared_rows = 0 THEN 'empty' ELSE 'loaded' END
        AS status,
    if(sum(bad_rows) OVER () > 0, 0, prepared_rows) AS stored_rows
FROM checked
