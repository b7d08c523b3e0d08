WITH readable AS (
    SELECT file_id, list(text ORDER BY place) FILTER (record_no = 0) AS header, max(record_no) AS records
    FROM delivered_tokens GROUP BY file_id
    HAVING max(place) = len(header)
)
SELECT
    file_id, CASE WHEN content IS NULL THEN 'missing' WHEN header IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    header[1] = '' AS had_index, if(had_index, header[2:], header) AS column_names, records::BIGINT AS record_count
FROM export_files LEFT JOIN readable USING (file_id)
