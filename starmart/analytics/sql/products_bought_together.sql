WITH contents AS (SELECT DISTINCT source_system, order_id, product_key FROM kept_sales_lines),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS orders FROM contents)
SELECT
    a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT (source_system, order_id)) FROM contents) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b USING (source_system, order_id)
WHERE a.product_key < b.product_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
