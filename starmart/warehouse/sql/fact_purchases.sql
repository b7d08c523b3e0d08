-- Without purchase_key, whose numbering is open.
SELECT * EXCLUDE (purchase_order_id) FROM purchase_lines
WHERE creation_date IS NOT NULL
    AND supplier_key IN (SELECT supplier_id FROM dim_supplier)
    AND product_key IN (SELECT product_id FROM dim_product)
