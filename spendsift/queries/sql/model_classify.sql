WITH latest AS (
    SELECT panel AS panel_clean, first(reply_id ORDER BY replied_at DESC, reply_id DESC) AS reply_id
    FROM model_replies
    GROUP BY panel
)
SELECT
    panel_clean,
    designation_clean,
    reply_id,
    coalesce(status, 'failed') AS status,
    coalesce(canonical, '') AS canonical,
    coalesce(COLUMNS('^l\d$'), 'Non classé'),
    coalesce(confidence, 0) AS confidence,
    match_rationale
FROM (SELECT panel_clean, designation_clean FROM cache_lookup WHERE NOT is_hit)
LEFT JOIN latest USING (panel_clean)
LEFT JOIN parse_classifications USING (reply_id)
