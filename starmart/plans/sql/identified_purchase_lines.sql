-- Purchase lines with their own id and their header, before any repair.
WITH typed AS (
    SELECT
        d.id AS line_id, o.purchase_order_id, read_moment(o.creation_date) AS creation_date,
        o.supplier_id AS supplier_key, coalesce(o.created_by, 0) AS employee_key, d.product_id AS product_key,
        read_count(d.quantity) AS quantity, read_number(d.unit_cost) AS unit_cost
    FROM a_purchase_details d
    JOIN a_purchase_orders o ON o.purchase_order_id = d.purchase_order_id
)
SELECT *, TRY_CAST(unit_cost::DECIMAL(38,4) * quantity AS DECIMAL(18,4)) AS total_purchase_cost FROM typed
