WITH first_rules AS (
    SELECT canonical, min(priority) AS priority, arg_min([l1, l2, l3, l4, l5], priority) AS path
    FROM load_rules
    WHERE doc_name = 'active'
    GROUP BY canonical
), placed AS (
    SELECT * REPLACE (coalesce(path, repeat(['Non classé'], 5)) AS path)
    FROM _gold_panels
    LEFT JOIN first_rules ON canonical = panel_canonical
)
SELECT
    panel_canonical,
    priority AS rule_priority,
    path[1] AS category_l1, path[2] AS category_l2, path[3] AS category_l3,
    path[4] AS category_l4, path[5] AS category_l5,
    sum(row_count)::BIGINT AS row_count,
    sum(if(levels <> path, row_count, 0))::BIGINT AS moved_rows
FROM placed
GROUP BY panel_canonical, priority, path
