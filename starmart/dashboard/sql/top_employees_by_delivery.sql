SELECT
    member AS employee, delivered, not_delivered, orders, delivery_rate,
    row_number() OVER (ORDER BY orders DESC, member)::INTEGER AS rank
FROM delivery_crosstab WHERE group_by = 'employee'
QUALIFY rank <= 10
