-- Partial: leaves out run_id, which differs from run to run.
SELECT
    raw_file, row_seq, id, panel, designation, designation_clean, panel_clean, row_hash,
    source_file, token_count, panel_canonical, COLUMNS('^category_l')
FROM _silver
