WITH product AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS sharing FROM dim_product),
customer AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS sharing FROM dim_customer),
supplier AS (SELECT *, count(*) OVER (PARTITION BY supplier_id) AS sharing FROM dim_supplier),
employee AS (SELECT *, count(*) OVER (PARTITION BY employee_id) AS sharing FROM listed_employees),
counted (table_name, checks) AS (
    SELECT 'dim_product', [
        ('primary_key', 'product_id', count(*) FILTER (sharing > 1)),
        ('length', 'product_code', count(*) FILTER (length(product_code) > 50)),
        ('length', 'product_name', count(*) FILTER (length(product_name) > 100)),
        ('length', 'category', count(*) FILTER (length(category) > 50))
    ] FROM product
    UNION ALL
    SELECT 'dim_customer', [
        ('primary_key', 'customer_id', count(*) FILTER (sharing > 1)),
        ('length', 'company', count(*) FILTER (length(company) > 50)),
        ('length', 'first_name', count(*) FILTER (length(first_name) > 50)),
        ('length', 'last_name', count(*) FILTER (length(last_name) > 50)),
        ('length', 'city', count(*) FILTER (length(city) > 50)),
        ('length', 'country_region', count(*) FILTER (length(country_region) > 50))
    ] FROM customer
    UNION ALL
    SELECT 'dim_supplier', [
        ('primary_key', 'supplier_id', count(*) FILTER (sharing > 1)),
        ('length', 'company', count(*) FILTER (length(company) > 50)),
        ('length', 'first_name', count(*) FILTER (length(first_name) > 50)),
        ('length', 'last_name', count(*) FILTER (length(last_name) > 50)),
        ('length', 'city', count(*) FILTER (length(city) > 50)),
        ('length', 'country_region', count(*) FILTER (length(country_region) > 50))
    ] FROM supplier
    UNION ALL
    SELECT 'dim_employee', [
        ('primary_key', 'employee_id', count(*) FILTER (sharing > 1)),
        ('length', 'company', count(*) FILTER (length(company) > 50)),
        ('length', 'first_name', count(*) FILTER (length(first_name) > 50)),
        ('length', 'last_name', count(*) FILTER (length(last_name) > 50)),
        ('length', 'job_title', count(*) FILTER (length(job_title) > 50))
    ] FROM employee
    UNION ALL
    SELECT 'fact_sales', [
        ('not_null', 'order_date', count(*) FILTER (order_date IS NULL)),
        ('not_null', 'quantity', count(*) FILTER (quantity IS NULL)),
        ('not_null', 'unit_price', count(*) FILTER (unit_price IS NULL)),
        ('not_null', 'discount', count(*) FILTER (discount IS NULL)),
        ('not_null', 'tax_rate', count(*) FILTER (tax_rate IS NULL)),
        ('not_null', 'total_revenue', count(*) FILTER (total_revenue IS NULL)),
        ('length', 'order_status', count(*) FILTER (length(order_status) > 50))
    ] FROM all_sales_lines
    UNION ALL
    SELECT 'fact_sales', [
        ('foreign_key', 'customer_key', count(*) FILTER (unknown_party)),
        ('foreign_key', 'employee_key', count(*) FILTER (unknown_employee)),
        ('foreign_key', 'product_key', count(*) FILTER (unknown_product))
    ] FROM judged_order_lines WHERE fact_name = 'sales'
    UNION ALL
    SELECT 'fact_purchases', [
        ('not_null', 'creation_date', count(*) FILTER (creation_date IS NULL)),
        ('not_null', 'quantity', count(*) FILTER (quantity IS NULL)),
        ('not_null', 'unit_cost', count(*) FILTER (unit_cost IS NULL)),
        ('not_null', 'total_purchase_cost', count(*) FILTER (total_purchase_cost IS NULL))
    ] FROM purchase_lines
    UNION ALL
    SELECT 'fact_purchases', [
        ('foreign_key', 'supplier_key', count(*) FILTER (unknown_party)),
        ('foreign_key', 'employee_key', count(*) FILTER (unknown_employee)),
        ('foreign_key', 'product_key', count(*) FILTER (unknown_product))
    ] FROM judged_order_lines WHERE fact_name = 'purchases'
)
SELECT table_name, found[1] AS rule, found[2] AS column_name, found[3] AS violations
FROM (SELECT table_name, unnest(checks) AS found FROM counted)
