-- What is added to B's ids: A's largest id of the same kind plus 1000, or 0 if A has none.
SELECT
    (SELECT coalesce(max(id) + 1000, 0) FROM a_products) AS product,
    coalesce(max(id) FILTER (kind = 'customer') + 1000, 0) AS customer,
    coalesce(max(id) FILTER (kind = 'supplier') + 1000, 0) AS supplier,
    coalesce(max(id) FILTER (kind = 'employee') + 1000, 0) AS employee
FROM a_contacts
