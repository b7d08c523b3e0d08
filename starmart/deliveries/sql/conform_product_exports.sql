WITH texts AS (
    SELECT
        file_id, record_no, source_system, under['ID'][1] AS id, under['Product Code'][1] AS product_code,
        under['Product Name'][1] AS product_name, false AS coded, NULL AS category_id, under['Category'][1] AS category,
        under['Standard Cost'][1] AS cost, under['List Price'][1] AS price, under['Reorder Level'][1] AS level
    FROM delivered_records
    WHERE source_system = 'A' AND table_name = 'Products'
        AND file_id NOT IN (SELECT file_id FROM incomplete_product_exports)
    UNION ALL
    SELECT
        file_id, record_no, source_system, coalesce(under['ProductID'], under['Product ID'])[1],
        coalesce(under['ProductCode'], [''])[1], coalesce(under['ProductName'], under['Product Name'], [''])[1],
        under['CategoryID'] IS NOT NULL, under['CategoryID'][1], coalesce(under['CategoryName'], ['Unknown'])[1],
        coalesce(under['StandardCost'], ['0'])[1], coalesce(under['UnitPrice'], under['List Price'], ['0'])[1],
        coalesce(under['ReorderLevel'], ['0'])[1]
    FROM delivered_records WHERE source_system = 'B' AND table_name = 'Products'
)
SELECT
    file_id, record_no, source_system, read_id(id) AS source_id, product_code, product_name,
    if(coded, label, category) AS category, read_number(cost) AS standard_cost, read_number(price) AS list_price,
    read_count(level) AS reorder_level
FROM texts LEFT JOIN code_lists ON list_name = 'category' AND code = read_id(category_id)
WHERE source_id IS NOT NULL
