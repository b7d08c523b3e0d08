SELECT year, month, month_name, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue
FROM selected_sales GROUP BY ALL
