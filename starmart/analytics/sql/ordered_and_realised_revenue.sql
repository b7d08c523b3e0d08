SELECT
    customer_company AS customer, year, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS ordered_revenue,
    coalesce(sum(total_revenue) FILTER (is_delivered = 1), 0)::DECIMAL(28,4) AS realised_revenue,
    coalesce(sum(total_revenue) FILTER (is_delivered = 0), 0)::DECIMAL(28,4) AS open_revenue,
    if(ordered_revenue = 0, 0, (100 * realised_revenue)::DOUBLE / ordered_revenue::DOUBLE) AS realised_pct,
    (min(order_date) FILTER (is_delivered = 0))::DATE AS oldest_open_day
FROM sales_view WHERE customer_company IS NOT NULL
GROUP BY customer_company, year
