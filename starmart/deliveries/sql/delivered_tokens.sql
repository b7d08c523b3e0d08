-- Every field of every well-quoted file, unquoted, by record (0 is the header) and place in the record.
WITH split AS (
    SELECT file_id, regexp_extract_all(text, '("([^"]|"")*"|[^",\n][^,\n]*?|)(,|\r?\n)') AS tokens, text
    FROM (SELECT file_id, content || chr(13) || chr(10) AS text FROM export_files)
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM split WHERE array_to_string(tokens, '') = text
),
fields AS (
    SELECT
        file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        coalesce(lag(ends_with(token, chr(10))) OVER (PARTITION BY file_id ORDER BY token_no), true) AS opens_record
    FROM tokens
    QUALIFY NOT (opens_record AND regexp_full_match(token, '\r?\n'))
),
records AS (
    SELECT *, sum(opens_record::INTEGER) OVER (PARTITION BY file_id ORDER BY token_no)::INTEGER - 1 AS record_no
    FROM fields
)
SELECT
    file_id, record_no, row_number() OVER (PARTITION BY file_id, record_no ORDER BY token_no) AS place,
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS text
FROM records
