WITH checks (table_name, reading, column_names) AS (VALUES
    ('a_products', 'number', ['standard_cost', 'list_price']), ('a_products', 'count', ['reorder_level']),
    ('a_orders', 'moment', ['order_date']), ('a_orders', 'number', ['shipping_fee']),
    ('a_order_details', 'count', ['quantity']), ('a_order_details', 'number', ['unit_price', 'discount']),
    ('a_purchase_orders', 'moment', ['creation_date']),
    ('a_purchase_details', 'count', ['quantity']), ('a_purchase_details', 'number', ['unit_cost']),
    ('b_products', 'number', ['unit_price']), ('b_products', 'count', ['reorder_level']),
    ('b_contacts', 'id', ['id']),
    ('b_orders', 'id', ['customer_id', 'employee_id']), ('b_orders', 'moment', ['order_date']),
    ('b_orders', 'number', ['freight']),
    ('b_order_details', 'count', ['quantity']), ('b_order_details', 'number', ['unit_price', 'discount'])
),
raw_rows (table_name, fields) AS (
    SELECT 'a_products', to_json(t) FROM a_products t
    UNION ALL SELECT 'a_orders', to_json(t) FROM a_orders t
    UNION ALL SELECT 'a_order_details', to_json(t) FROM a_order_details t
    UNION ALL SELECT 'a_purchase_orders', to_json(t) FROM a_purchase_orders t
    UNION ALL SELECT 'a_purchase_details', to_json(t) FROM a_purchase_details t
    UNION ALL SELECT 'b_products', to_json(t) FROM b_products t
    UNION ALL SELECT 'b_contacts', to_json(t) FROM b_contacts t
    UNION ALL SELECT 'b_orders', to_json(t) FROM b_orders t
    UNION ALL SELECT 'b_order_details', to_json(t) FROM b_order_details t
),
texts AS (
    SELECT table_name, column_name, reading, fields ->> column_name AS text, count(fields) AS occurrences
    FROM (SELECT *, unnest(column_names) AS column_name FROM checks) LEFT JOIN raw_rows USING (table_name)
    GROUP BY ALL
),
judged AS (
    SELECT *, text IS NOT NULL AND CASE reading
        WHEN 'number' THEN read_number(text) IS NULL
        WHEN 'count' THEN read_count(text) IS NULL
        WHEN 'id' THEN read_id(text) IS NULL
        ELSE read_moment(text) IS NULL
    END AS unreadable
    FROM texts
)
SELECT
    table_name, column_name, sum(occurrences)::BIGINT AS total_rows,
    sum(if(text IS NULL, occurrences, 0))::BIGINT AS null_rows,
    sum(if(unreadable, occurrences, 0))::BIGINT AS unreadable_rows,
    first(text ORDER BY occurrences DESC, text) FILTER (unreadable) AS commonest_unreadable
FROM judged
GROUP BY ALL
