-- Partial: leaves out run_id, which differs from run to run.
SELECT
    id, designation_clean, panel_clean, panel_canonical, COLUMNS('^category_l'),
    token_count, row_hash, source_file
FROM _gold
