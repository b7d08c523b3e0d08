WITH RECURSIVE links (one, other) AS (
    SELECT a.customer_id, b.customer_id FROM customer_traits a JOIN customer_traits b USING (name, city)
    UNION
    SELECT a.customer_id, b.customer_id FROM customer_traits a JOIN customer_traits b USING (digits)
    WHERE length(digits) >= 10
),
reach (customer_id, member) AS (
    SELECT customer_id, customer_id FROM customer_traits
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
