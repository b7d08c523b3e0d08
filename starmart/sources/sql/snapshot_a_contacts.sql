SELECT id, kind, company, last_name, first_name, job_title, city, country_region
FROM later_contacts
WHERE table_name = 'a_contacts' AND id IS NOT NULL AND kind IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY id, kind)
