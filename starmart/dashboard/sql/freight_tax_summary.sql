SELECT
    count(*) AS orders, count(*) FILTER (freight_cost >= 500) AS high_freight_orders,
    coalesce(sum(freight_cost) FILTER (freight_cost >= 500), 0)::DECIMAL(28,4) AS freight_without_tax,
    coalesce(sum(freight_tax), 0)::DECIMAL(30,5) AS freight_tax,
    coalesce(sum(freight_with_tax) FILTER (freight_cost >= 500), 0)::DECIMAL(30,5) AS freight_with_tax
FROM selected_sales
