SELECT month_year, delivery_status, count(*) AS orders, dense_rank() OVER (ORDER BY year, month)::INTEGER AS month_no
FROM selected_sales GROUP BY year, month, month_year, delivery_status
