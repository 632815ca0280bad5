WITH paths AS (
    SELECT
        panels,
        unnest([[l1], [l1, l2], [l1, l2, l3], [l1, l2, l3, l4], [l1, l2, l3, l4, l5]]) AS names
    FROM _usable_groups
), claimed AS (
    SELECT DISTINCT names, unnest(panels) AS panel_clean
    FROM paths
    WHERE NOT list_has_any(names, ['', 'Non classé'])
)
SELECT
    array_to_string(names, ' > ') AS path,
    len(names)::INTEGER AS depth,
    count(row_count) AS panel_count,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    panel_count < 2 AS is_unsupported,
    len(names) = 1 AND panel_count < 3 AS is_sparse_domain,
    len(regexp_extract_all(names[-1], '[^\pZ\t-\r\x1c-\x1f\x85]+')) > 6 AS has_long_name
FROM claimed
LEFT JOIN _gold_panels USING (panel_clean)
GROUP BY names
