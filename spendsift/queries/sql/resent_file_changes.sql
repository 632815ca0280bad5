SELECT
    raw_file,
    old_lines + new_lines - all_lines AS unchanged_lines,
    all_lines - old_lines AS added_lines,
    all_lines - new_lines AS dropped_lines
FROM (
    SELECT
        raw_file,
        count(DISTINCT row_hash) FILTER (delivery = 1) AS old_lines,
        count(DISTINCT row_hash) FILTER (delivery = 2) AS new_lines,
        count(DISTINCT row_hash) AS all_lines
    FROM _cleaned_lines
    GROUP BY raw_file
    HAVING count(DISTINCT delivery) = 2
)
