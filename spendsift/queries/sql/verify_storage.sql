-- Sound storage has no fault, and holds the rows that the two deliveries imply.
WITH in_silver AS (
    SELECT
        count(*) AS n,
        count(*) FILTER (origin = 'loaded') AS loaded,
        count(*) FILTER (origin = 'readmitted') AS readmitted
    FROM replace_changed_source
),
in_force AS (
    SELECT
        count(*) AS n,
        count(*) FILTER (outcome = 'cross' OR (delivery = 2 AND outcome = 'kept')) AS contenders
    FROM _cleaned_lines
    WHERE delivery = 2 OR raw_file NOT IN (SELECT raw_file FROM later_lines)
),
versions AS (
    SELECT DISTINCT raw_file, count(*) AS n, list((row_seq, id, panel, designation) ORDER BY row_seq)
    FROM _all_lines
    GROUP BY delivery, raw_file
),
sizes (check_name, n) AS (
    SELECT unnest(['fingerprint_index', 'unique_fingerprints']), n FROM in_silver
    UNION ALL SELECT 'standby_index', contenders - (SELECT loaded FROM in_silver) FROM in_force
    UNION ALL SELECT 'silver_catalog', n + (SELECT readmitted FROM in_silver) FROM in_force
    UNION ALL SELECT 'bronze_catalog', coalesce(sum(n), 0)::BIGINT FROM versions
)
SELECT
    check_name, n AS found_rows, n AS expected_rows, 0::BIGINT AS faults, NULL::TEXT AS first_fault
FROM sizes
