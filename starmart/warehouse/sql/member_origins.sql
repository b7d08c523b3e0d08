-- Every member with the system and id behind its key, its name, and its attributes as one text.
WITH members (dimension, member_key, name, attributes, key_offset, is_of_a) AS (
    SELECT
        'dim_product', product_id, product_name,
        to_json((product_code, product_name, category, standard_cost::VARCHAR, list_price::VARCHAR, reorder_level)),
        (SELECT product FROM key_offsets), product_id IN (SELECT id FROM a_products)
    FROM dim_product
    UNION ALL
    SELECT
        'dim_customer', customer_id, company, to_json([company, first_name, last_name, city, country_region]),
        (SELECT customer FROM key_offsets), customer_id IN (SELECT id FROM a_contacts WHERE kind = 'customer')
    FROM dim_customer
    UNION ALL
    SELECT
        'dim_supplier', supplier_id, company, to_json([company, first_name, last_name, city, country_region]),
        (SELECT supplier FROM key_offsets), supplier_id IN (SELECT id FROM a_contacts WHERE kind = 'supplier')
    FROM dim_supplier
    UNION ALL
    SELECT
        'dim_employee', employee_id, company, to_json([company, first_name, last_name, job_title]),
        (SELECT employee FROM key_offsets), employee_id IN (SELECT id FROM a_contacts WHERE kind = 'employee')
    FROM listed_employees
    UNION ALL
    SELECT
        'dim_employee', employee_id, company, to_json('placeholder'), (SELECT employee FROM key_offsets),
        employee_id IN (SELECT employee_key FROM sales_lines_a UNION SELECT employee_key FROM purchase_lines)
    FROM dim_employee ANTI JOIN listed_employees USING (employee_id)
)
SELECT
    dimension, if(is_of_a, 'A', 'B') AS source_system, member_key - if(is_of_a, 0, key_offset) AS source_id,
    member_key, name, attributes::VARCHAR AS attributes
FROM members
