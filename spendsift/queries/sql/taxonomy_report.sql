WITH nodes AS (
    SELECT names, in_tree, count(priority) AS rule_count
    FROM _nodes AS node
    LEFT JOIN load_rules AS rule
        ON rule.doc_name = node.doc_name AND [l1, l2, l3, l4, l5][:len(names)] = names
    WHERE node.doc_name = 'active'
    GROUP BY ALL
)
SELECT
    array_to_string(names, ' > ') AS path,
    len(names)::INTEGER AS depth,
    in_tree,
    rule_count,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    count(panel_clean) AS panel_count,
    100 * coalesce(sum(row_count), 0) / (SELECT nullif(count(*), 0) FROM _gold) AS share_pct
FROM nodes
LEFT JOIN _gold_panels ON levels[:len(names)] = names
GROUP BY names, in_tree, rule_count
