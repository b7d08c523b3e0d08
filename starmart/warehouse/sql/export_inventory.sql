-- For a landing folder in which every table is present.
SELECT source_system, export_name, 'read' AS status, row_count
FROM (VALUES
    ('A', 'Products', (SELECT count(*) FROM a_products)),
    ('A', 'Customers', (SELECT count(*) FROM a_contacts WHERE kind = 'customer')),
    ('A', 'Suppliers', (SELECT count(*) FROM a_contacts WHERE kind = 'supplier')),
    ('A', 'Employees', (SELECT count(*) FROM a_contacts WHERE kind = 'employee')),
    ('A', 'Orders', (SELECT count(*) FROM a_orders)),
    ('A', 'Order Details', (SELECT count(*) FROM a_order_details)),
    ('A', 'Orders Status', (SELECT count(*) FROM code_lists WHERE list_name = 'order_status')),
    ('A', 'Purchase Orders', (SELECT count(*) FROM a_purchase_orders)),
    ('A', 'Purchase Order Details', (SELECT count(*) FROM a_purchase_details)),
    ('B', 'Products', (SELECT count(*) FROM b_products)),
    ('B', 'Categories', (SELECT count(*) FROM code_lists WHERE list_name = 'category')),
    ('B', 'Customers', (SELECT count(*) FROM b_contacts WHERE kind = 'customer')),
    ('B', 'Suppliers', (SELECT count(*) FROM b_contacts WHERE kind = 'supplier')),
    ('B', 'Employees', (SELECT count(*) FROM b_contacts WHERE kind = 'employee')),
    ('B', 'Orders', (SELECT count(*) FROM b_orders)),
    ('B', 'Order Details', (SELECT count(*) FROM b_order_details))
) exports (source_system, export_name, row_count)
