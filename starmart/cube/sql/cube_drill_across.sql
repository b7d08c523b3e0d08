WITH sides AS (
    SELECT
        measure_group = 'sales' AS sold, product_key AS product_id, job_title, year, product_name, count(*) AS lines,
        coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(28,4) AS value
    FROM cube_lines GROUP BY ALL
)
SELECT
    product_id, job_title, year, product_name,
    max(lines) FILTER (sold) AS sales_lines, max(units) FILTER (sold) AS sold_quantity,
    max(value) FILTER (sold) AS total_revenue,
    max(lines) FILTER (NOT sold) AS purchase_lines, max(units) FILTER (NOT sold) AS purchased_quantity,
    max(value) FILTER (NOT sold) AS total_purchase_cost
FROM sides GROUP BY ALL
