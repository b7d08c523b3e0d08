WITH movements (product_id, moment, purchased, sold) AS (
    SELECT product_key, creation_date, quantity, 0 FROM fact_purchases
    UNION ALL SELECT product_key, order_date, 0, quantity FROM fact_sales
),
months AS (
    SELECT
        product_id, date_trunc('month', moment)::DATE AS month_start, coalesce(sum(purchased), 0)::BIGINT AS purchased,
        coalesce(sum(sold), 0)::BIGINT AS sold
    FROM movements GROUP BY ALL
)
SELECT
    months.*, sum(purchased - sold) OVER (PARTITION BY product_id ORDER BY month_start)::BIGINT AS balance,
    coalesce(balance <= reorder_level, false) AS needs_reorder
FROM months JOIN dim_product USING (product_id)
