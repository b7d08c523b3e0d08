WITH items AS (
    SELECT
        was.month_start AS old_month, was.category AS old_category, was.revenue AS old,
        now.month_start AS new_month, now.category AS new_category, now.revenue AS new,
        old + new IS NOT NULL AND (old_month <> new_month OR old_category IS DISTINCT FROM new_category) AS moved
    FROM sales_items was
    FULL JOIN later(sales_items) now USING (source_system, order_id, product_id)
),
steps AS (
    SELECT
        old_month AS month_start, old_category AS category, old AS revenue_before,
        if(new IS NULL, old, 0) AS removed, if(moved, old, 0) AS moved_out
    FROM items WHERE old IS NOT NULL
    UNION ALL BY NAME
    SELECT
        new_month AS month_start, new_category AS category, new AS revenue_after,
        if(old IS NULL, new, 0) AS added, if(moved, old, 0) AS moved_in, new - old AS corrected
    FROM items WHERE new IS NOT NULL
)
SELECT month_start, category, coalesce(sum(COLUMNS(* EXCLUDE (month_start, category))), 0)::DECIMAL(28,4)
FROM (
    SELECT month_start, category, revenue_before, added, removed, moved_in, moved_out, corrected, revenue_after
    FROM steps
)
GROUP BY month_start, category
