SELECT
    raw_file,
    row_seq,
    row_hash,
    CASE
        WHEN outcome = 'intra' THEN 'intra'
        WHEN row_hash IN (SELECT row_hash FROM _lines WHERE is_valid) THEN 'history'
        WHEN outcome = 'cross' THEN 'cross'
        ELSE 'new'
    END AS outcome
FROM _cleaned_lines
WHERE delivery = 2 AND is_valid
