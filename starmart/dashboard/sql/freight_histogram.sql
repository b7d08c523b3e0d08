-- Amounts are counted in ten-thousandths, so that the bins come from whole-number division.
WITH amounts AS (
    SELECT (freight_cost::DECIMAL(38,4) * 10000)::HUGEINT AS amount
    FROM selected_sales WHERE freight_cost IS NOT NULL
),
ranged AS (SELECT amount, min(amount) OVER () AS lo, max(amount) OVER () AS hi FROM amounts),
binned AS (
    SELECT lo, hi, if(lo = hi, 1, least(50 * (amount - lo) // (hi - lo) + 1, 50))::INTEGER AS bin FROM ranged
)
SELECT
    bin, (50 * lo + (bin - 1) * (hi - lo)) / 500000 AS lower_edge,
    (50 * lo + bin * (hi - lo)) / 500000 AS upper_edge, count(*) AS orders
FROM binned GROUP BY bin, lo, hi
