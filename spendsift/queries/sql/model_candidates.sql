SELECT
    panel_clean,
    count(*) AS row_count,
    first(designation_clean ORDER BY token_count, row_hash) AS designation_clean
FROM _gold
WHERE rule_priority IS NULL
GROUP BY panel_clean
HAVING count(*) >= 5
