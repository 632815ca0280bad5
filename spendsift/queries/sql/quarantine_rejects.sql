-- Partial: leaves out run_id, which differs from run to run.
SELECT
    chunk,
    raw_file,
    row_seq,
    coalesce(line.id, '') AS id,
    coalesce(panel, '') AS panel,
    coalesce(designation, '') AS designation,
    coalesce(line.designation_clean, '') AS designation_clean,
    coalesce(line.panel_clean, '') AS panel_clean,
    rejected_reasons
FROM _lines AS line
JOIN validate_records USING (raw_file, row_seq)
WHERE NOT line.is_valid
