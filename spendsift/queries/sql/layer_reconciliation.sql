SELECT
    raw_file,
    count(*) AS raw_rows,
    count(*) FILTER (outcome = 'rejected') AS rejected_rows,
    count(*) FILTER (outcome IN ('intra', 'cross')) AS duplicate_rows,
    count(*) FILTER (outcome = 'kept' AND panel_clean IS NULL) AS no_panel_rows,
    count(panel_clean) FILTER (outcome = 'kept' AND token_count > 300) AS too_long_rows,
    count(panel_clean) FILTER (outcome = 'kept' AND token_count <= 300) AS gold_rows
FROM _lines
GROUP BY ALL
