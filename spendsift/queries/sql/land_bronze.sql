SELECT
    raw_file,
    chunk,
    batch_no * 100000 + 1 AS first_row,
    max(row_seq) AS last_row,
    count(*) AS row_count,
    sum(length(concat(id, panel, designation)))::BIGINT AS text_chars
FROM _all_lines
WHERE delivery = 1
GROUP BY ALL
