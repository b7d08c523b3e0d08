SELECT
    order_status, count(*) AS line_count, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue, is_delivered,
    regexp_matches(lower(order_status), '(not |un|in|partly |partially )(shipped|complete|delivered)') IS TRUE
        AS is_doubtful
FROM sales_view GROUP BY order_status, is_delivered
