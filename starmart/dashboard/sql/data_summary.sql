SELECT
    choice,
    (SELECT count(*) FROM sales_view) AS sales_records,
    (SELECT count(*) FROM purchases_view) AS purchase_records,
    (
        SELECT count(*) FROM sales_view
        WHERE (choice = 'none' OR year IN (2022, 2024)) AND (choice <> 'years_and_category' OR category = 'Cordials')
    ) AS filtered_sales,
    (SELECT count(*) FROM purchases_view WHERE choice = 'none' OR year IN (2022, 2024)) AS filtered_purchases,
    (SELECT min(order_date)::DATE FROM sales_view) AS first_order_date,
    (SELECT max(order_date)::DATE FROM sales_view) AS last_order_date
FROM (VALUES ('none'), ('years'), ('years_and_category')) choices (choice)
