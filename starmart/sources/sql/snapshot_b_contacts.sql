SELECT b_id AS id, kind, company_name, contact_name, first_name, last_name, title, city, country
FROM later_contacts
WHERE table_name = 'b_contacts' AND b_id IS NOT NULL AND kind IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY b_id, kind)
