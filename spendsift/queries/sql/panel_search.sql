SELECT row_hash, id, panel_clean, designation_clean, token_count
FROM _gold
WHERE regexp_matches(panel_clean, lower('RUBAN|pompe'))
