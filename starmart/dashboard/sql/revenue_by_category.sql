SELECT
    category, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue, count(*) AS orders,
    row_number() OVER (ORDER BY revenue DESC, category)::INTEGER AS rank
FROM selected_sales WHERE category IS NOT NULL GROUP BY category
