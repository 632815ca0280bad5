SELECT
    row_hash, raw_file, row_seq, id, designation_clean, panel_clean, token_count, panel_canonical,
    CASE WHEN delivery = 2 THEN 'loaded' WHEN outcome = 'kept' THEN 'stored' ELSE 'readmitted' END
        AS origin
FROM _classified_lines
WHERE is_valid AND (delivery = 2 OR raw_file NOT IN (SELECT raw_file FROM later_lines))
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY origin <> 'stored', raw_file, row_seq) = 1
