SELECT
    CASE
        WHEN confidence < 0.50 THEN 'weak'
        WHEN confidence < 0.70 THEN 'plausible'
        WHEN confidence < 0.90 THEN 'strong'
        ELSE 'exact'
    END AS band,
    count(*) AS reply_count,
    count(*) FILTER (parsed) AS reviewed_count,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (parsed AND verdict = 'HARD_FAIL') AS hard_fail_count,
    count(*) FILTER (has_correction AND NOT is_valid) AS corrected_count,
    100 * valid_count / nullif(reviewed_count, 0) AS valid_pct
FROM parse_classifications
LEFT JOIN _latest_audits USING (reply_id)
WHERE status = 'ok'
GROUP BY band
