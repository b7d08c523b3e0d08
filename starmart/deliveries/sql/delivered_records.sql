-- Each record as a map from header to a list of the values under it, so that null and absent differ.
WITH headers AS (
    SELECT file_id, record_no, column_name, list(field_value ORDER BY column_no) AS texts
    FROM extract_export_fields GROUP BY ALL
)
SELECT
    file_id, record_no, source_system, table_name, exported_at,
    map_from_entries(list((column_name, texts))) AS under
FROM headers JOIN export_files USING (file_id)
GROUP BY ALL
