-- Without sales_key, whose numbering is open.
WITH cells AS (
    SELECT
        if(grouping(line_no) = 0, 'line', 'all') AS level, customer_key, employee_key, product_key,
        count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(unit_price), 0)::DECIMAL(28,4) AS sum_unit_price,
        sum(discount::DECIMAL(18,4))::DOUBLE AS sum_discount, sum(tax_rate::DECIMAL(18,4))::DOUBLE AS sum_tax_rate,
        coalesce(sum(total_revenue), 0)::DECIMAL(28,4) AS total_revenue,
        coalesce(sum(freight_cost), 0)::DECIMAL(28,4) AS freight_cost, count(total_revenue) AS order_count
    FROM (SELECT row_number() OVER () AS line_no, * FROM fact_sales)
    GROUP BY GROUPING SETS ((line_no, customer_key, employee_key, product_key), ())
)
SELECT *, (freight_cost * if(freight_cost >= 500, 1.1, 1.0))::DECIMAL(30,5) AS freight_with_tax
FROM cells
WHERE line_count > 0
