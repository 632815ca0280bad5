-- The categories of every document, as lists of names.
WITH RECURSIVE tree AS (
    SELECT doc_name, [root.key] AS names, root.value AS node
    FROM _documents, json_each(document, '$.tree') AS root
    WHERE json_type(document, '$.tree') = 'OBJECT'
    UNION ALL
    SELECT doc_name, names || [coalesce(child ->> '$.name', child ->> '$')], child
    FROM (SELECT *, unnest(node -> '$.children[*]') AS child FROM tree WHERE len(names) < 5)
    WHERE json_type(child) = 'VARCHAR' OR json_type(child, '$.name') = 'VARCHAR'
), rule_paths AS (
    SELECT
        doc_name,
        unnest([[l1], [l1, l2], [l1, l2, l3], [l1, l2, l3, l4], [l1, l2, l3, l4, l5]]) AS names
    FROM load_rules
)
SELECT doc_name, names, bool_or(of_tree) AS in_tree, bool_or(NOT of_tree) AS in_rules
FROM (
    SELECT doc_name, names, true AS of_tree FROM tree
    UNION ALL
    SELECT doc_name, names, false FROM rule_paths WHERE NOT list_has_any(names, ['', 'Non classé'])
)
GROUP BY ALL
