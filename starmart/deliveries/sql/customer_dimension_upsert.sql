WITH texts AS (
    SELECT
        *, coalesce(under['CustomerID'], under['Customer ID'])[1] AS id,
        if(under['ContactName'] IS NULL, [''], regexp_extract_all(under['ContactName'][1], '[^\p{Z}\t-\r\x{85}]+'))
            AS words
    FROM delivered_records WHERE source_system = 'B' AND table_name = 'Customers'
),
changes AS (
    SELECT
        read_id(id) + (SELECT customer FROM key_offsets) AS customer_id,
        coalesce(under['CompanyName'], under['Company'], [''])[1] AS company, words[1] AS first_name,
        words[-1] AS last_name, coalesce(under['City'], [''])[1] AS city,
        coalesce(under['Country'], under['CountryRegion'], [''])[1] AS country_region
    FROM texts
    WHERE read_id(id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY read_id(id) ORDER BY exported_at DESC, file_id DESC, record_no DESC) = 1
)
SELECT c.*, CASE
    WHEN d.customer_id IS NULL THEN 'inserted' WHEN c IS DISTINCT FROM d THEN 'updated' ELSE 'unchanged'
END AS action
FROM changes c LEFT JOIN dim_customer d ON d.customer_id = c.customer_id
UNION ALL
SELECT *, 'unchanged' FROM dim_customer WHERE customer_id NOT IN (SELECT customer_id FROM changes)
