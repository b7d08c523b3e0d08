WITH lines AS (
    SELECT
        unnest(['category', 'country', 'customer', 'employee', 'product']) AS report,
        unnest([category, customer_country, customer_company, employee_name, product_name]) AS member,
        year, quarter(order_date) AS quarter, total_revenue
    FROM sales_view
)
SELECT
    report, member, year,
    coalesce(sum(total_revenue) FILTER (quarter = 1), 0)::DECIMAL(28,4) AS q1,
    coalesce(sum(total_revenue) FILTER (quarter = 2), 0)::DECIMAL(28,4) AS q2,
    coalesce(sum(total_revenue) FILTER (quarter = 3), 0)::DECIMAL(28,4) AS q3,
    coalesce(sum(total_revenue) FILTER (quarter = 4), 0)::DECIMAL(28,4) AS q4,
    coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue
FROM lines WHERE member IS NOT NULL GROUP BY ALL
