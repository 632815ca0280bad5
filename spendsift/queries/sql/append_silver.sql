SELECT
    row_hash, raw_file, row_seq, id, designation_clean, panel_clean, token_count, panel_canonical,
    delivery AS load_no
FROM _classified_lines
WHERE is_valid AND (delivery = 1 OR raw_file NOT IN (SELECT raw_file FROM purchase_lines))
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY delivery, raw_file, row_seq) = 1
