-- The answer to the sample request.
WITH cells AS (
    SELECT
        grouping(year, category, job_title)::INTEGER AS all_mask, year, category, job_title,
        sum(coalesce(amount, 0)) FILTER (measure_group = 'sales') AS revenue,
        sum((amount IS NOT NULL)::INTEGER) FILTER (measure_group = 'sales') AS orders,
        sum(coalesce(freight_cost, 0)) FILTER (measure_group = 'sales') AS freight,
        sum(coalesce(amount, 0)) FILTER (measure_group = 'purchases') AS cost
    FROM cube_lines WHERE quarter(day) IN (3, 4)
    GROUP BY ROLLUP (year, category, job_title)
    HAVING count(*) > 0
)
SELECT
    all_mask, year, category, job_title, revenue::DECIMAL(28,4) AS total_revenue, orders::BIGINT AS order_count,
    (freight * if(freight >= 500, 1.1, 1.0))::DECIMAL(30,5) AS freight_with_tax,
    cost::DECIMAL(28,4) AS total_purchase_cost
FROM cells
