SELECT
    coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue, count(*) AS orders,
    count(*) FILTER (is_delivered = 1) AS delivered_orders,
    if(count(*) = 0, 0, 100 * delivered_orders / count(*)) AS delivery_rate,
    if(count(*) = 0, 0, revenue::DOUBLE / count(*)) AS avg_order_value,
    count(*) FILTER (freight_cost >= 500) AS high_freight_orders,
    coalesce(sum(freight_tax), 0)::DECIMAL(30,5) AS freight_tax
FROM selected_sales
