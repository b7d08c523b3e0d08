WITH costs AS (
    SELECT product_key, creation_date, max(unit_cost) AS last_cost
    FROM fact_purchases WHERE unit_cost IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT s.*, last_cost, coalesce(last_cost, if(standard_cost > 0, standard_cost, NULL))::DECIMAL(28,4) AS unit_cost
    FROM fact_sales s
    JOIN dim_product p ON p.product_id = s.product_key
    ASOF LEFT JOIN costs c ON c.product_key = s.product_key AND c.creation_date <= s.order_date
    WHERE total_revenue IS NOT NULL
)
SELECT
    product_key AS product_id, year(order_date)::INTEGER AS year, count(last_cost) AS purchase_costed_lines,
    count(unit_cost) - count(last_cost) AS standard_costed_lines, count(*) - count(unit_cost) AS uncosted_lines,
    coalesce(sum(total_revenue) FILTER (unit_cost IS NOT NULL), 0)::DECIMAL(28,4) AS revenue,
    coalesce(sum(quantity * unit_cost), 0)::DECIMAL(28,4) AS cost, (revenue - cost)::DECIMAL(28,4) AS margin
FROM lines GROUP BY product_key, year
