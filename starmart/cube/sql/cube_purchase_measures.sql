SELECT
    supplier_id, category, year(creation_date)::INTEGER AS year, company, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(unit_cost), 0)::DECIMAL(28,4) AS sum_unit_cost,
    coalesce(sum(total_purchase_cost), 0)::DECIMAL(28,4) AS total_purchase_cost
FROM fact_purchases
JOIN dim_supplier ON supplier_id = supplier_key
JOIN dim_product ON product_id = product_key
GROUP BY ALL
