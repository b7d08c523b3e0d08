WITH prices AS (
    SELECT p.source_system, source_id, exported_at, list_price
    FROM conform_product_exports p JOIN export_files USING (file_id)
    WHERE list_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.source_system, source_id, exported_at ORDER BY file_id DESC, record_no DESC
    ) = 1
),
changes AS (
    SELECT * FROM prices
    QUALIFY list_price IS DISTINCT FROM
        lag(list_price) OVER (PARTITION BY source_system, source_id ORDER BY exported_at)
)
SELECT
    source_system, source_id, row_number() OVER history::INTEGER AS version_no, list_price,
    exported_at AS valid_from, lead(exported_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY source_system, source_id ORDER BY exported_at)
