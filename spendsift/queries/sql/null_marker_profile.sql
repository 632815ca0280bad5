WITH fields AS (
    SELECT
        raw_file,
        unnest(['id', 'panel', 'designation']) AS field_name,
        unnest([id, panel, designation]) AS text
    FROM purchase_lines
), judged AS (
    SELECT
        *,
        regexp_replace(lowered, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            IN ('', '-', 'nan', 'none', 'null', 'n/a') AS is_marker,
        base_text IN ('', '-', 'nan', 'none', 'null', 'n/a') AS cleans_to_marker
    FROM fields
    LEFT JOIN _base_texts USING (text)
)
SELECT
    raw_file,
    field_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (is_marker) AS marker_rows,
    count(*) FILTER (cleans_to_marker AND NOT is_marker) AS hidden_rows
FROM judged
GROUP BY ALL
