SELECT id AS supplier_id, company, first_name, last_name, city, country_region
FROM a_contacts WHERE kind = 'supplier'
UNION ALL
SELECT number + (SELECT supplier FROM key_offsets), company_name, words[1], words[-1], city, country
FROM usable_b_contacts WHERE kind = 'supplier'
