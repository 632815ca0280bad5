WITH results AS (
    SELECT *, 'cache' AS origin FROM cache_lookup WHERE is_hit
    UNION ALL BY NAME
    SELECT *, if(status = 'ok', 'model', 'failed') AS origin FROM model_audit
)
SELECT
    row_hash,
    id,
    gold.designation_clean,
    panel_clean,
    token_count,
    coalesce(if(canonical = '', panel_clean, canonical), gold.panel_canonical) AS panel_canonical,
    coalesce(l1, path.category_l1) AS category_l1,
    coalesce(l2, path.category_l2) AS category_l2,
    coalesce(l3, path.category_l3) AS category_l3,
    coalesce(l4, path.category_l4) AS category_l4,
    coalesce(l5, path.category_l5) AS category_l5,
    coalesce(results.origin, if(gold.rule_priority IS NULL, 'none', 'rule')) AS origin
FROM _gold AS gold
JOIN canonical_to_path AS path USING (panel_canonical)
LEFT JOIN results USING (panel_clean)
