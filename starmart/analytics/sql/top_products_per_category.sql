WITH products AS (
    SELECT
        year(order_date)::INTEGER AS year, category, product_id, product_name,
        coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue
    FROM fact_sales JOIN dim_product ON product_id = product_key
    WHERE category IS NOT NULL GROUP BY ALL
)
SELECT
    year, category, row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id)::INTEGER AS rank,
    product_id, product_name, revenue,
    coalesce((100 * revenue)::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year, category), 0)::DOUBLE, 0)
        AS share_pct
FROM products
QUALIFY rank <= 5
