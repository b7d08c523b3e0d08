WITH checks (fact_name, key_column) AS (VALUES
    ('sales', 'employee_key'), ('sales', 'customer_key'), ('sales', 'product_key'),
    ('purchases', 'employee_key'), ('purchases', 'supplier_key'), ('purchases', 'product_key')
),
added_for_sales AS (
    SELECT employee_key FROM judged_order_lines WHERE fact_name = 'sales' AND unknown_employee
),
seen (fact_name, key_column, orphan, dropped) AS (
    SELECT
        fact_name, 'employee_key',
        CASE WHEN unknown_employee AND (fact_name = 'sales' OR employee_key NOT IN (FROM added_for_sales))
            THEN employee_key
        END,
        false
    FROM judged_order_lines
    UNION ALL
    SELECT fact_name, party_column, if(unknown_party, party_key, NULL), unknown_party FROM judged_order_lines
    UNION ALL
    SELECT fact_name, 'product_key', if(unknown_product, product_key, NULL), unknown_product
    FROM judged_order_lines WHERE NOT unknown_party
)
SELECT
    fact_name, key_column, count(DISTINCT orphan) AS orphan_count,
    list_sort(list_distinct(list(orphan)))[:10] AS smallest_orphans,
    count(*) FILTER (dropped) AS lines_dropped, count(*) FILTER (NOT dropped) AS lines_kept
FROM checks LEFT JOIN seen USING (fact_name, key_column)
GROUP BY ALL
