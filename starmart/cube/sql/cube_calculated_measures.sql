WITH lines AS (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'All']) AS period FROM fact_sales
),
cells AS (
    SELECT customer_key, period, count(total_revenue) AS order_count, coalesce(sum(freight_cost), 0) AS freight
    FROM lines
    GROUP BY ALL
)
SELECT
    customer_key AS customer_id, period, order_count, freight::DECIMAL(28,4) AS freight_cost,
    (freight * if(freight >= 500, 1.1, 1.0))::DECIMAL(30,5) AS freight_with_tax
FROM cells
