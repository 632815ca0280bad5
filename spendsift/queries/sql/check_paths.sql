SELECT
    reply_id,
    confidence,
    depth,
    levels[depth + 1:] <> repeat(['Non classé'], 5 - depth) AS has_gap,
    known_depth = depth AS known_path,
    has_gap OR NOT known_path AS hard_fail,
    CASE
        WHEN confidence < 0.40 AND (depth > 0 OR has_gap) THEN 'INCONSISTENT'
        WHEN confidence >= 0.90 AND hard_fail THEN 'OVERCONFIDENT'
        WHEN confidence < 0.50 AND NOT hard_fail THEN 'CONSERVATIVE'
        ELSE 'OK'
    END AS confidence_flag
FROM _placed_results
