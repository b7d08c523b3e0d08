SELECT 'Without Tax' AS freight_type, freight_without_tax::DECIMAL(30,5) AS amount FROM freight_tax_summary
UNION ALL
SELECT 'With Tax', freight_with_tax FROM freight_tax_summary
