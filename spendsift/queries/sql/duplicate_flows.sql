SELECT
    copy.raw_file,
    original.raw_file AS first_file,
    count(DISTINCT row_hash) AS line_count,
    count(*) AS record_count
FROM _lines AS copy
JOIN _lines AS original USING (row_hash)
WHERE original.outcome = 'kept' AND copy.raw_file <> original.raw_file
GROUP BY ALL
