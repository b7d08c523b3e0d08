WITH customers AS (
    SELECT customer_key AS customer_id, sum(total_revenue)::DECIMAL(28,4) AS revenue
    FROM fact_sales GROUP BY customer_key HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS through, sum(revenue) OVER () AS whole
    FROM customers WINDOW best AS (ORDER BY revenue DESC, customer_id)
)
SELECT
    customer_id, revenue, rank, through::DECIMAL(28,4) AS cumulative_revenue,
    (100 * through)::DOUBLE / whole::DOUBLE AS cumulative_pct,
    CASE
        WHEN 100 * (through - revenue) < 80 * whole THEN 'A'
        WHEN 100 * (through - revenue) < 95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
