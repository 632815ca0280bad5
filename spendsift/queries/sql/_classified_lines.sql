-- The cleaned records of both deliveries, classified by the rules in use.
SELECT
    line.*,
    priority AS rule_priority,
    coalesce(canonical, line.panel_clean) AS panel_canonical,
    coalesce(l1, if(line.panel_clean IS NULL, NULL, 'Non classé')) AS category_l1,
    coalesce(l2, if(line.panel_clean IS NULL, NULL, 'Non classé')) AS category_l2,
    coalesce(l3, if(line.panel_clean IS NULL, NULL, 'Non classé')) AS category_l3,
    coalesce(l4, if(line.panel_clean IS NULL, NULL, 'Non classé')) AS category_l4,
    coalesce(l5, if(line.panel_clean IS NULL, NULL, 'Non classé')) AS category_l5,
    [category_l1, category_l2, category_l3, category_l4, category_l5] AS levels
FROM _cleaned_lines AS line
LEFT JOIN (SELECT * FROM _active_matches WHERE priority = winner) USING (panel_clean)
