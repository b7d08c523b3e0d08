WITH by_year_choice AS (
    SELECT year::VARCHAR AS year_choice, * FROM sales_view
    UNION ALL SELECT 'default', * FROM selected_sales
    UNION ALL SELECT 'all', * FROM sales_view
),
by_choice AS (
    SELECT * FROM by_year_choice WHERE category IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS category) FROM by_year_choice
)
SELECT
    year_choice, category, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue, count(*) AS orders,
    count(*) FILTER (is_delivered = 1) AS delivered_orders, 100 * delivered_orders / count(*) AS delivery_rate,
    revenue::DOUBLE / count(*) AS avg_order_value, count(*) FILTER (freight_cost >= 500) AS high_freight_orders,
    sum(freight_tax)::DECIMAL(30,5) AS freight_tax
FROM by_choice
GROUP BY year_choice, category
