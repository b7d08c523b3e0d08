SELECT
    grouping(year, category, country_region, job_title)::INTEGER AS all_mask,
    year, category, country_region, job_title, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(unit_value), 0)::DECIMAL(28,4) AS sum_unit_price,
    sum(discount::DECIMAL(19,4))::DOUBLE AS sum_discount, sum(tax_rate::DECIMAL(19,4))::DOUBLE AS sum_tax_rate,
    coalesce(sum(amount), 0)::DECIMAL(28,4) AS total_revenue,
    coalesce(sum(freight_cost), 0)::DECIMAL(28,4) AS freight_cost
FROM cube_lines WHERE measure_group = 'sales'
GROUP BY CUBE (year, category, country_region, job_title)
HAVING count(*) > 0
