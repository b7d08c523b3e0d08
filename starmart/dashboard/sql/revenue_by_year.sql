SELECT year, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue, count(*) AS orders
FROM selected_sales GROUP BY year
