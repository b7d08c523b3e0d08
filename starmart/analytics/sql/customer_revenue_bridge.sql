WITH years AS (
    SELECT customer_key, year(order_date)::INTEGER AS year, coalesce(sum(total_revenue), 0) AS revenue
    FROM fact_sales GROUP BY ALL
),
pairs AS (
    SELECT coalesce(this.year, prior.year + 1) AS year, prior.revenue AS was, this.revenue AS now
    FROM years this FULL JOIN years prior ON prior.customer_key = this.customer_key AND prior.year + 1 = this.year
)
SELECT
    year,
    coalesce(sum(was), 0)::DECIMAL(28,4) AS revenue_year_before,
    coalesce(sum(now) FILTER (was IS NULL), 0)::DECIMAL(28,4) AS won,
    coalesce(sum(now - was) FILTER (now > was), 0)::DECIMAL(28,4) AS grown,
    coalesce(sum(now - was) FILTER (now < was), 0)::DECIMAL(28,4) AS shrunk,
    coalesce(sum(-was) FILTER (now IS NULL), 0)::DECIMAL(28,4) AS lost,
    sum(now)::DECIMAL(28,4) AS revenue
FROM pairs GROUP BY year HAVING count(now) > 0
