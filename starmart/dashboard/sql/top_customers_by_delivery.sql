SELECT
    member AS customer, delivered, not_delivered, orders, delivery_rate,
    row_number() OVER (ORDER BY orders DESC, member)::INTEGER AS rank
FROM delivery_crosstab WHERE group_by = 'customer'
QUALIFY rank <= 10
