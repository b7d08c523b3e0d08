-- To whole dollars, half to even: a tie after an even digit is cut off instead of rounded up.
WITH shown AS (
    SELECT *, list_transform([revenue, freight_tax], lambda amount:
        if(amount < 0, '$-', '$')
        || format('{:,}', abs(if(abs(amount) % 2 = 0.5, trunc(amount), round(amount)))::HUGEINT)
    ) AS dollars
    FROM sales_kpis
)
SELECT
    unnest([1, 2, 3, 4, 5]) AS card_no,
    unnest(['Total Revenue', 'Total Orders', 'Delivery Rate', 'Average Order Value', 'Freight Tax Collected']) AS label,
    unnest([
        dollars[1], format('{:,}', orders),
        format('{:.1f}%', if(orders = 0, 0, round_even(1000 * delivered_orders / orders, 0)) / 10),
        format('${:,.2f}', avg_order_value), dollars[2]
    ]) AS value,
    unnest([
        (SELECT if(count(*) = 0, 'all years', count(*) || ' year(s)') FROM default_years),
        format('{:,} delivered', delivered_orders), NULL, NULL, format('{:,} orders taxed', high_freight_orders)
    ]) AS note
FROM shown
