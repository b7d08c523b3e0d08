-- Every row stays, with the values of the last one that has its id.
WITH listed AS (SELECT * FROM later_orders WHERE table_name = 'b_orders')
SELECT b_order_id AS order_id, b_customer_id AS customer_id, b_employee_id AS employee_id, order_date, freight, status
FROM (SELECT b_order_id FROM listed)
JOIN (SELECT * FROM listed QUALIFY row_id = max(row_id) OVER (PARTITION BY b_order_id)) USING (b_order_id)
