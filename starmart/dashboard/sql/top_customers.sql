SELECT
    customer_company AS customer, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue, count(*) AS orders,
    row_number() OVER (ORDER BY revenue DESC, customer_company)::INTEGER AS rank
FROM selected_sales WHERE customer_company IS NOT NULL GROUP BY customer_company
QUALIFY rank <= 10
