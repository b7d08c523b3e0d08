WITH lines (group_by, member, is_delivered) AS (
    SELECT 'customer', customer_company, is_delivered FROM selected_sales
    UNION ALL SELECT 'employee', employee_name, is_delivered FROM selected_sales
    UNION ALL SELECT 'year', year::VARCHAR, is_delivered FROM selected_sales
),
counted AS (
    SELECT
        group_by, member, sum(is_delivered)::BIGINT AS delivered, count(*) AS orders,
        1000 * delivered // count(*) AS tenths, 1000 * delivered % count(*) AS remainder
    FROM lines WHERE member IS NOT NULL GROUP BY group_by, member
)
SELECT
    group_by, member, delivered, orders - delivered AS not_delivered, orders,
    (tenths + (2 * remainder > orders OR (2 * remainder = orders AND tenths % 2 = 1))::INTEGER) / 10 AS delivery_rate
FROM counted
