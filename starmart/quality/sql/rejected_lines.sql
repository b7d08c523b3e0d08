WITH lines AS (
    SELECT
        'sales_a' AS feed, d.order_id, d.product_id, d.quantity AS quantity_text, d.unit_price AS price_text,
        o.order_id AS header, read_moment(o.order_date) AS moment, o.customer_id AS party_key,
        d.product_id AS product_key
    FROM a_order_details d LEFT JOIN a_orders o ON o.order_id = d.order_id
    UNION ALL
    SELECT
        'sales_b', d.order_id, d.product_id, d.quantity, d.unit_price, o.order_id, read_moment(o.order_date),
        read_id(o.customer_id) + (SELECT customer FROM key_offsets), d.product_id + (SELECT product FROM key_offsets)
    FROM b_order_details d LEFT JOIN (SELECT DISTINCT * FROM b_orders) o ON o.order_id = d.order_id
    UNION ALL
    SELECT
        'purchases', d.purchase_order_id, d.product_id, d.quantity, d.unit_cost, o.purchase_order_id,
        read_moment(o.creation_date), o.supplier_id, d.product_id
    FROM a_purchase_details d LEFT JOIN a_purchase_orders o ON o.purchase_order_id = d.purchase_order_id
),
judged AS (
    SELECT feed, order_id, product_id, quantity_text, price_text, CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN party_key IS NOT NULL AND if(
            feed = 'purchases',
            party_key NOT IN (SELECT supplier_id FROM dim_supplier),
            party_key NOT IN (SELECT customer_id FROM dim_customer)
        ) THEN 'unknown_party'
        WHEN product_key IS NOT NULL AND product_key NOT IN (SELECT product_id FROM dim_product)
            THEN 'unknown_product'
        WHEN moment IS NULL THEN 'no_date'
        WHEN party_key IS NULL THEN 'no_party'
        WHEN product_key IS NULL THEN 'no_product'
    END AS reason
    FROM lines
)
SELECT * FROM judged WHERE reason IS NOT NULL
