SELECT
    raw_file,
    chunk,
    count(*) AS log_rows,
    count(DISTINCT run_id) AS run_count,
    count(*) - count(
        total_rows + valid_rows + rejected_rows + rejection_rate
            + intra_duplicates + cross_duplicates + written_to_silver + duration_s
    ) AS incomplete_rows,
    count(*) FILTER (
        total_rows <> valid_rows + rejected_rows
            OR valid_rows <> intra_duplicates + cross_duplicates + written_to_silver
    ) AS contradictory_rows
FROM run_log
GROUP BY raw_file, chunk
HAVING log_rows > 1 OR incomplete_rows + contradictory_rows > 0
