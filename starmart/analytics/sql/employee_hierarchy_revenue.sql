WITH RECURSIVE listed AS (
    SELECT
        number + (SELECT employee FROM key_offsets) AS employee_id,
        read_id(reports_to) + (SELECT employee FROM key_offsets) AS boss
    FROM usable_b_contacts WHERE kind = 'employee'
),
staff AS (
    SELECT
        employee_id, if(boss IN (SELECT employee_id FROM listed), boss, NULL) AS manager_id,
        (SELECT coalesce(sum(total_revenue), 0) FROM fact_sales WHERE employee_key = employee_id) AS revenue
    FROM listed
),
chains (member, head) AS (
    SELECT employee_id, employee_id FROM staff
    UNION
    SELECT member, manager_id FROM chains JOIN staff ON employee_id = head WHERE manager_id IS NOT NULL
),
depths AS (
    SELECT member AS employee_id, if(bool_or(manager_id IS NULL), count(*) - 1, NULL)::INTEGER AS depth
    FROM chains JOIN staff ON staff.employee_id = head GROUP BY member
),
teams AS (
    SELECT head AS employee_id, count(*) AS team_size, sum(revenue)::DECIMAL(28,4) AS team_revenue
    FROM chains JOIN staff ON staff.employee_id = member GROUP BY head
)
SELECT employee_id, manager_id, depth, team_size, revenue::DECIMAL(28,4) AS own_revenue, team_revenue
FROM staff JOIN depths USING (employee_id) JOIN teams USING (employee_id)
