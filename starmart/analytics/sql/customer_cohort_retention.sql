WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY cohort_month)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_key) AS active_customers, 100 * count(DISTINCT customer_key) / cohort_size AS retention_pct,
    coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
