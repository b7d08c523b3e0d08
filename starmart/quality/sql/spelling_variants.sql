SELECT
    dimension, attribute, member AS spelling, count(*) AS members,
    first(member) OVER (
        PARTITION BY dimension, attribute, regexp_replace(lower(trim(member, ' ')), ' +', ' ', 'g')
        ORDER BY count(*) DESC, member
    ) AS usual_spelling
FROM (
    SELECT 'dim_product', unnest(['category', 'product_name']), unnest([category, product_name]) FROM dim_product
    UNION ALL
    SELECT 'dim_customer', unnest(['company', 'country_region']), unnest([company, country_region]) FROM dim_customer
    UNION ALL
    SELECT 'dim_employee', 'job_title', job_title FROM listed_employees
) texts (dimension, attribute, member)
WHERE trim(member, ' ') <> ''
GROUP BY dimension, attribute, member
QUALIFY spelling <> usual_spelling
