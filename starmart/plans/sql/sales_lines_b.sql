-- B's order lines with their header and moved keys, before any repair.
WITH typed AS (
    SELECT
        o.order_id, read_moment(o.order_date) AS order_date,
        read_id(o.customer_id) + (SELECT customer FROM key_offsets) AS customer_key,
        read_id(o.employee_id) + (SELECT employee FROM key_offsets) AS employee_key,
        d.product_id + (SELECT product FROM key_offsets) AS product_key,
        read_count(d.quantity) AS quantity, read_number(d.unit_price) AS unit_price,
        coalesce(read_number(d.discount), 0) AS rebate, read_number(o.freight) AS freight_cost, o.status
    FROM b_order_details d
    JOIN b_orders o ON o.order_id = d.order_id
)
SELECT
    order_id, order_date, customer_key, employee_key, product_key,
    quantity, unit_price, rebate::DOUBLE AS discount, if(freight_cost >= 500, 0.1, 0)::DOUBLE AS tax_rate,
    TRY(round(unit_price::DECIMAL(38,4) * quantity * (1 - rebate::DECIMAL(19,4)), 4)::DECIMAL(18,4))
        AS total_revenue,
    freight_cost, status AS order_status
FROM typed
