-- B's contacts with a readable id, one per kind and number, with the words of their contact name.
SELECT *, read_id(id) AS number, regexp_extract_all(contact_name, '[^\p{Z}\t-\r\x{85}]+') AS words
FROM b_contacts
WHERE number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, number ORDER BY id) = 1
