SELECT
    count(*) AS sales_rows, coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS total_revenue,
    coalesce(avg(total_revenue), 0)::DOUBLE AS avg_revenue, count(*) FILTER (tax_rate > 0) AS taxed_lines
FROM fact_sales
