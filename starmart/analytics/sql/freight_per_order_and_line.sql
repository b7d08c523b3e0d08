WITH lines AS (
    SELECT
        *, coalesce(freight_cost, 0) AS freight, if(freight_cost >= 500, freight_cost::DECIMAL(19,4) * 0.1, 0) AS tax,
        row_number() OVER (PARTITION BY source_system, order_id) = 1 AS is_first
    FROM kept_sales_lines
)
SELECT
    source_system, year(order_date)::INTEGER AS year, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(freight)::DECIMAL(28,4) AS freight_by_line, (sum(freight) FILTER (is_first))::DECIMAL(28,4) AS freight_by_order,
    sum(tax)::DECIMAL(30,5) AS tax_by_line, (sum(tax) FILTER (is_first))::DECIMAL(30,5) AS tax_by_order,
    coalesce(sum(total_revenue), 0)::DOUBLE / count(DISTINCT order_id) AS revenue_per_order
FROM lines GROUP BY ALL
