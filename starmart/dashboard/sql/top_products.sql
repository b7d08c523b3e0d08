SELECT
    product_name AS product, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sold, count(*) AS orders,
    row_number() OVER (ORDER BY revenue DESC, product_name)::INTEGER AS rank
FROM selected_sales WHERE product_name IS NOT NULL GROUP BY product_name
QUALIFY rank <= 20
