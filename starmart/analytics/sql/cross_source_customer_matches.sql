-- Two names are at most one edit apart if their common start and end leave at most one character of the longer.
WITH pairs AS (
    SELECT
        a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS one, b.name AS other,
        greatest(length(a.name), length(b.name)) AS longer
    FROM customer_traits a JOIN customer_traits b USING (city)
    WHERE a.source_system = 'A' AND b.source_system = 'B' AND abs(length(a.name) - length(b.name)) <= 1
)
SELECT customer_id_a, customer_id_b, (one <> other)::INTEGER AS distance
FROM pairs
WHERE list_bool_or([
    left(one, n) = left(other, n) AND right(one, longer - n - 1) = right(other, longer - n - 1) FOR n IN range(longer)
])
