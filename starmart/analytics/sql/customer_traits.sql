-- Every customer with the values by which firms are recognised.
WITH customers AS (
    SELECT 'A' AS source_system, id AS customer_id, company, city, business_phone AS phone
    FROM a_contacts WHERE kind = 'customer'
    UNION ALL
    SELECT 'B', number + (SELECT customer FROM key_offsets), company_name, city, phone
    FROM usable_b_contacts WHERE kind = 'customer'
)
SELECT
    source_system, customer_id, city, nullif(regexp_replace(lower(trim(company, ' ')), ' +', ' ', 'g'), '') AS name,
    regexp_replace(phone, '[^0-9]', '', 'g') AS digits
FROM customers
