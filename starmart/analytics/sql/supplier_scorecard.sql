WITH receipts AS (
    SELECT DISTINCT
        d.id AS line_id, read_moment(d.date_received)::DATE AS received, read_moment(o.expected_date)::DATE AS expected
    FROM a_purchase_details d JOIN a_purchase_orders o USING (purchase_order_id)
)
SELECT
    supplier_id, company, year(creation_date)::INTEGER AS year, count(*) AS line_count,
    coalesce(sum(total_purchase_cost), 0)::DECIMAL(28,4) AS spend,
    coalesce(sum(total_purchase_cost - standard_cost::DECIMAL(38,4) * quantity) FILTER (standard_cost > 0), 0)
        ::DECIMAL(28,4) AS price_variance,
    count(received) AS received_lines, avg(received - creation_date::DATE) AS avg_lead_days,
    100 * avg((received <= expected)::INTEGER) AS on_time_pct
FROM identified_purchase_lines
JOIN receipts USING (line_id)
JOIN dim_supplier ON supplier_id = supplier_key
JOIN dim_product ON product_id = product_key
WHERE creation_date IS NOT NULL
GROUP BY ALL
