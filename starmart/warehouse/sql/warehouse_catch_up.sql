WITH compared AS (
    SELECT members, content, revenue, purchase_cost, sum(earlier) AS earlier, sum(copies - earlier) AS copies
    FROM (SELECT *, copies AS earlier FROM lines_by_origin UNION ALL SELECT *, 0 FROM later(lines_by_origin))
    GROUP BY ALL
),
figures AS (
    SELECT
        member.dimension, member.source_system, member.source_id,
        sum(greatest(copies - earlier, 0)) AS lines_added, sum(greatest(earlier - copies, 0)) AS lines_removed,
        sum(copies) AS line_count, sum(revenue::DECIMAL(38,4) * copies::BIGINT) AS revenue,
        sum(purchase_cost::DECIMAL(38,4) * copies::BIGINT) AS purchase_cost
    FROM (SELECT unnest(members) AS member, * FROM compared)
    GROUP BY ALL
)
SELECT
    dimension, source_system, source_id,
    CASE
        WHEN was.member_key IS NULL THEN 'inserted'
        WHEN now.member_key IS NULL THEN 'deleted'
        WHEN was.attributes = now.attributes THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    if(now.member_key IS NULL, NULL, was.member_key) AS kept_key, now.name,
    coalesce(lines_added, 0)::BIGINT AS lines_added, coalesce(lines_removed, 0)::BIGINT AS lines_removed,
    coalesce(line_count, 0)::BIGINT AS line_count, coalesce(revenue, 0)::DECIMAL(28,4) AS revenue,
    coalesce(purchase_cost, 0)::DECIMAL(28,4) AS purchase_cost
FROM member_origins was
FULL JOIN later(member_origins) now USING (dimension, source_system, source_id)
LEFT JOIN figures USING (dimension, source_system, source_id)
