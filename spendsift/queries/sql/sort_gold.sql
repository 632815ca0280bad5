SELECT
    row_number() OVER (ORDER BY panel_clean, token_count, row_hash) AS row_no,
    row_hash, panel_clean, token_count
FROM _gold
