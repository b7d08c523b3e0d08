WITH sold AS (
    SELECT category, make_date(year, month, 1) AS month_start, sum(total_revenue) AS amount FROM sales_view GROUP BY ALL
),
calendar AS (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sold),
grid AS (
    SELECT category, unnest((SELECT * FROM calendar))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM sold WHERE category IS NOT NULL)
),
months AS (
    SELECT category, month_start, coalesce(amount, 0)::DECIMAL(28,4) AS revenue
    FROM grid LEFT JOIN sold USING (category, month_start)
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY category, year(month_start) ORDER BY month_start)::DECIMAL(28,4) AS year_to_date,
    sum(revenue) OVER (PARTITION BY category ORDER BY month_start ROWS 11 PRECEDING)::DECIMAL(28,4)
        AS trailing_12_months,
    lag(revenue, 12) OVER (PARTITION BY category ORDER BY month_start) AS revenue_year_before,
    (100 * (revenue - revenue_year_before))::DOUBLE / nullif(revenue_year_before, 0)::DOUBLE AS growth_pct
FROM months
