SELECT purchase_order_id, supplier_id, created_by, creation_date
FROM later_orders
WHERE table_name = 'a_purchase_orders' AND purchase_order_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY purchase_order_id)
