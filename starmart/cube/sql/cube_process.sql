SELECT
    measure_group, year, count(DISTINCT (day, party_key, employee_key, product_key)) AS leaf_cells,
    count(DISTINCT (day, party_key, product_key)) FILTER (employee_key = -1) AS unknown_member_cells,
    count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount
FROM cube_lines GROUP BY ALL
