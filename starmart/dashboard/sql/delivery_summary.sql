SELECT
    orders, delivered_orders AS delivered, orders - delivered_orders AS not_delivered,
    delivery_rate AS delivered_pct, 100 - delivery_rate AS not_delivered_pct
FROM sales_kpis
