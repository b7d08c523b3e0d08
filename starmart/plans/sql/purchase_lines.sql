SELECT * EXCLUDE (line_id) FROM identified_purchase_lines
