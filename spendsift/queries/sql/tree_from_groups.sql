WITH pairs AS (
    SELECT l1, l2, min(place) AS first_seen, count(*) AS group_count
    FROM _usable_groups
    GROUP BY ALL
    UNION ALL
    SELECT 'Non classé', 'Non classé', NULL, 0
    WHERE 'Non classé' NOT IN (SELECT l1 FROM _usable_groups)
)
SELECT
    l1,
    l2,
    (dense_rank() OVER (ORDER BY domain_seen NULLS LAST))::INTEGER AS l1_no,
    (row_number() OVER (PARTITION BY l1 ORDER BY first_seen))::INTEGER AS l2_no,
    group_count
FROM (SELECT *, min(first_seen) OVER (PARTITION BY l1) AS domain_seen FROM pairs)
