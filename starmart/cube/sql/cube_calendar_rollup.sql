WITH periods AS (
    SELECT 'All' AS period, 'all' AS level, NULL AS first_day, * FROM cube_lines
    UNION ALL SELECT year::VARCHAR, 'year', date_trunc('year', day), * FROM cube_lines
    UNION ALL SELECT year || '-Q' || quarter(day), 'quarter', date_trunc('quarter', day), * FROM cube_lines
    UNION ALL SELECT strftime(day, '%Y-%m'), 'month', date_trunc('month', day), * FROM cube_lines
    UNION ALL SELECT day::VARCHAR, 'date', day, * FROM cube_lines
)
SELECT
    measure_group, period, level, first_day::DATE AS period_start, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(unit_value), 0)::DECIMAL(28,4) AS sum_unit_value,
    coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount
FROM periods GROUP BY ALL
