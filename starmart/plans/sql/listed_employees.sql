-- The employees that either system lists, without placeholders.
SELECT id AS employee_id, company, first_name, last_name, job_title
FROM a_contacts WHERE kind = 'employee'
UNION ALL
SELECT number + (SELECT employee FROM key_offsets), 'Example Trading', first_name, last_name, title
FROM usable_b_contacts WHERE kind = 'employee'
