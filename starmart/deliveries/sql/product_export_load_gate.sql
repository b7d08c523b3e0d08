SELECT
    file_id, count(*) AS record_count, count(*) FILTER (copies > 1) AS duplicate_key_rows,
    count(*) FILTER (length(product_code) > 50 OR length(category) > 50 OR length(product_name) > 100) AS too_long_rows,
    if(duplicate_key_rows + too_long_rows > 0, 'blocked', 'loaded') AS status,
    if(status = 'loaded', record_count, 0) AS stored_rows
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, source_id) AS copies FROM conform_product_exports)
GROUP BY file_id
