WITH named AS (
    SELECT employee_key FROM all_sales_lines UNION SELECT employee_key FROM purchase_lines
)
SELECT * FROM listed_employees
UNION ALL
SELECT employee_key, 'Unknown', 'Unknown', 'ID_' || employee_key, 'Unknown'
FROM named
WHERE employee_key IS NOT NULL AND employee_key NOT IN (SELECT employee_id FROM listed_employees)
