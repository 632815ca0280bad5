-- Partial: leaves out run_id and duration_s, which differ from run to run.
SELECT
    raw_file,
    chunk,
    count(*) AS total_rows,
    count(*) FILTER (is_valid) AS valid_rows,
    total_rows - valid_rows AS rejected_rows,
    round_even(10000 * rejected_rows / total_rows, 0) / 100 AS rejection_rate,
    count(*) FILTER (outcome = 'intra') AS intra_duplicates,
    count(*) FILTER (outcome = 'cross') AS cross_duplicates,
    count(*) FILTER (outcome = 'kept') AS written_to_silver
FROM _lines
GROUP BY raw_file, chunk
