SELECT delivery_status, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM selected_sales GROUP BY delivery_status
