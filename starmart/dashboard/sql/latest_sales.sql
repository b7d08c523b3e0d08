WITH newest AS (
    SELECT *, discount::DECIMAL(19,4) AS rebate, row_number() OVER (
        ORDER BY order_date DESC, customer_company, product_name, category, quantity, unit_price, discount,
            total_revenue, order_status
    )::INTEGER AS rank
    FROM selected_sales
    QUALIFY rank <= 100
),
-- To two decimals, half to even: a tie after an even digit is cut off instead of rounded up.
hundredths AS (
    SELECT
        *,
        if(abs(unit_price) % 0.02 = 0.005, trunc(unit_price, 2), round(unit_price, 2)) AS price,
        if(abs(total_revenue) % 0.02 = 0.005, trunc(total_revenue, 2), round(total_revenue, 2)) AS revenue,
        if(abs(rebate) % 0.02 = 0.005, trunc(rebate, 2), round(rebate, 2)) AS share
    FROM newest
)
SELECT
    rank, strftime(order_date, '%Y-%m-%d') AS order_date, customer_company, product_name, category, quantity,
    if(unit_price < 0, '$-', '$') || format('{:,}', trunc(abs(price))::BIGINT) || right(price::VARCHAR, 3)
        AS unit_price,
    (share * 100)::BIGINT || '%' AS discount,
    if(total_revenue < 0, '$-', '$') || format('{:,}', trunc(abs(revenue))::BIGINT) || right(revenue::VARCHAR, 3)
        AS total_revenue,
    order_status
FROM hundredths
