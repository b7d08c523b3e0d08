WITH cells AS (
    SELECT *, unnest(column_names) AS column_name, generate_subscripts(column_names, 1) AS column_no
    FROM (SELECT *, unnest(generate_series(1, record_count)) AS record_no FROM extract_export_files)
)
SELECT
    c.file_id, c.record_no::INTEGER AS record_no, column_no::INTEGER AS column_no, column_name,
    if(text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'NaN'), NULL, text) AS field_value
FROM cells c
LEFT JOIN delivered_tokens t
    ON t.file_id = c.file_id AND t.record_no = c.record_no AND t.place = column_no + had_index::INTEGER
