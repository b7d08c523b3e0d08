-- A's order lines with their header, before any repair.
WITH typed AS (
    SELECT
        o.order_id, read_moment(o.order_date) AS order_date, o.customer_id, o.employee_id, d.product_id,
        read_count(d.quantity) AS quantity, read_number(d.unit_price) AS unit_price,
        coalesce(read_number(d.discount), 0) AS rebate, read_number(o.shipping_fee) AS freight_cost, s.label
    FROM a_order_details d
    JOIN a_orders o ON o.order_id = d.order_id
    LEFT JOIN code_lists s ON s.code = o.status_id AND s.list_name = 'order_status'
)
SELECT
    order_id, order_date, customer_id AS customer_key, employee_id AS employee_key, product_id AS product_key,
    quantity, unit_price, rebate::DOUBLE AS discount, if(freight_cost >= 500, 0.1, 0)::DOUBLE AS tax_rate,
    TRY(round(unit_price::DECIMAL(38,4) * quantity * (1 - rebate::DECIMAL(19,4)), 4)::DECIMAL(18,4))
        AS total_revenue,
    freight_cost, label AS order_status
FROM typed
