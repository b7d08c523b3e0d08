-- Without sales_key, whose numbering is open.
SELECT * EXCLUDE (source_system, order_id) FROM kept_sales_lines
