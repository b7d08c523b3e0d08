SELECT order_date::DATE AS order_day, customer_company AS customer, freight_cost, freight_tax, freight_with_tax
FROM selected_sales WHERE freight_cost >= 500
