WITH ids AS (
    SELECT kind, read_id(id) AS number, count(*) AS members FROM b_contacts GROUP BY ALL
    UNION ALL
    SELECT kind, id, count(*) FROM a_contacts GROUP BY ALL
    UNION ALL
    SELECT 'product table', id, count(*) FROM a_products GROUP BY ALL
    UNION ALL
    SELECT 'product table', product_id, count(*) FROM b_products GROUP BY ALL
),
errors AS (
    SELECT
        dimension,
        (SELECT coalesce(sum(members), 0) FROM ids WHERE ids.kind = d.kind AND number IS NULL)::BIGINT AS null_keys,
        (SELECT count(number) FROM ids WHERE ids.kind = d.kind AND members > 1) AS duplicate_keys,
        (SELECT count(DISTINCT key_value) FROM orphan_keys WHERE key_column = dimension || '_key') AS missing_keys
    FROM (VALUES
        ('product', 'product table'), ('customer', 'customer'), ('supplier', 'supplier'), ('employee', 'employee')
    ) d (dimension, kind)
)
SELECT *, null_keys + duplicate_keys + missing_keys > 0 AS stops_processing FROM errors
