SELECT file_id, [
    name FOR name IN ['ID', 'Product Code', 'Product Name', 'Category', 'Standard Cost', 'List Price', 'Reorder Level']
    IF NOT list_contains(column_names, name)
] AS missing_columns
FROM extract_export_files JOIN export_files USING (file_id)
WHERE source_system = 'A' AND table_name = 'Products' AND status = 'ok' AND len(missing_columns) > 0
