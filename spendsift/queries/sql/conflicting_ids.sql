SELECT
    id,
    count(*) AS record_count,
    count(DISTINCT raw_file) AS file_count,
    count(DISTINCT designation_clean) AS designation_count,
    count(DISTINCT panel_clean) AS panel_count
FROM _lines
WHERE is_valid
GROUP BY id
HAVING designation_count > 1 OR panel_count > 1
