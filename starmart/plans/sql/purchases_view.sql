-- Without purchase_key, whose numbering is open.
SELECT
    f.creation_date, s.company AS supplier_company, s.country_region AS supplier_country,
    p.product_name, p.category,
    if(e.employee_id IS NULL, 'Unknown ID_' || f.employee_key, e.first_name || ' ' || e.last_name)
        AS employee_name,
    f.quantity, f.unit_cost, f.total_purchase_cost, year(f.creation_date)::INTEGER AS year,
    month(f.creation_date)::INTEGER AS month, monthname(f.creation_date) AS month_name
FROM fact_purchases f
JOIN dim_supplier s ON s.supplier_id = f.supplier_key
JOIN dim_product p ON p.product_id = f.product_key
LEFT JOIN listed_employees e ON e.employee_id = f.employee_key
