WITH claims AS (
    SELECT
        priority,
        row_count,
        priority = winner AS wins,
        if(wins, length(regexp_extract(panel_clean, '^(.*?)(?:' || regex || ')', 1)), 0) AS skipped,
        skipped > 0 AND regexp_full_match(panel_clean[skipped:skipped + 1], '[\pL\pN_]{2}')
            AS midword
    FROM _active_matches
    JOIN _gold_panels USING (panel_clean)
)
SELECT
    priority,
    canonical,
    coalesce(sum(row_count), 0)::BIGINT AS matched_rows,
    count(row_count) AS matched_panels,
    sum(if(wins, row_count, 0))::BIGINT AS won_rows,
    count(*) FILTER (wins) AS won_panels,
    sum(if(midword, row_count, 0))::BIGINT AS midword_rows,
    CASE WHEN matched_rows = 0 THEN 'unused' WHEN won_rows = 0 THEN 'shadowed' ELSE 'live' END
        AS status
FROM load_rules
LEFT JOIN claims USING (priority)
WHERE doc_name = 'active'
GROUP BY priority, canonical
