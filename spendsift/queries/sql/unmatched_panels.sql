SELECT row_hash, id, panel_clean, count(*) OVER (PARTITION BY panel_clean) AS panel_rows
FROM _gold
WHERE rule_priority IS NULL
