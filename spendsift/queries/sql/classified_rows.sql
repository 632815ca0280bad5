SELECT
    (row_number() OVER (ORDER BY panel_clean, token_count, row_hash))::INTEGER AS row_no,
    row_hash, panel_clean, designation_clean, COLUMNS('^category_l')
FROM _gold
WHERE levels <> repeat(['Non classé'], 5)
QUALIFY row_no <= 500
