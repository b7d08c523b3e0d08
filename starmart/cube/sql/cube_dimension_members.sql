WITH members AS (
    SELECT 'dim_product' AS dimension, * FROM (SELECT product_name AS title, COLUMNS(*)::VARCHAR FROM dim_product)
    UNPIVOT INCLUDE NULLS (member FOR attribute IN (COLUMNS(* EXCLUDE (title))))
    UNION ALL
    SELECT 'dim_customer', * FROM (SELECT company AS title, COLUMNS(*)::VARCHAR FROM dim_customer)
    UNPIVOT INCLUDE NULLS (member FOR attribute IN (COLUMNS(* EXCLUDE (title))))
    UNION ALL
    SELECT 'dim_supplier', * FROM (SELECT company AS title, COLUMNS(*)::VARCHAR FROM dim_supplier)
    UNPIVOT INCLUDE NULLS (member FOR attribute IN (COLUMNS(* EXCLUDE (title))))
    UNION ALL
    SELECT 'dim_employee', * FROM (SELECT last_name AS title, COLUMNS(*)::VARCHAR FROM dim_employee)
    UNPIVOT INCLUDE NULLS (member FOR attribute IN (COLUMNS(* EXCLUDE (title))))
)
SELECT dimension, attribute, member, if(ends_with(attribute, '_id'), title, NULL) AS caption, count(*) AS dimension_rows
FROM members GROUP BY ALL
