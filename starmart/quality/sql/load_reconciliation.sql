WITH raw (feed, source_lines, distinct_lines) AS (
    SELECT 'sales_a', count(*), count(DISTINCT d) FROM a_order_details d
    UNION ALL
    SELECT 'sales_b', count(*), count(DISTINCT d) FROM b_order_details d
    UNION ALL
    SELECT 'purchases', count(*), count(DISTINCT d) FROM a_purchase_details d
),
loaded (feed, fact_rows, amount) AS (
    SELECT 'sales_a', count(*), sum(total_revenue) FROM kept_sales_lines WHERE source_system = 'A'
    UNION ALL
    SELECT 'sales_b', count(*), sum(total_revenue) FROM kept_sales_lines WHERE source_system = 'B'
    UNION ALL
    SELECT 'purchases', count(*), sum(total_purchase_cost) FROM fact_purchases
),
dropped AS (SELECT feed, count(*) AS lines FROM rejected_lines GROUP BY feed)
SELECT
    feed, source_lines, source_lines - distinct_lines AS repeated_lines, coalesce(lines, 0) AS rejected,
    fact_rows - source_lines + rejected AS extra_rows, fact_rows, coalesce(amount, 0)::DECIMAL(28,4) AS amount
FROM raw JOIN loaded USING (feed) LEFT JOIN dropped USING (feed)
