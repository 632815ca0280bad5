WITH latest AS (
    SELECT panel_clean, designation_clean, entry.*, coalesce(status = 'ok', false) AS is_hit
    FROM model_candidates
    LEFT JOIN cached_results AS entry
        ON panel = panel_clean AND designation = designation_clean
        AND model_name = 'trieur-2' AND taxonomy_name = 'active'
    QUALIFY row_number() OVER (PARTITION BY panel_clean ORDER BY cached_at DESC, entry_id DESC) = 1
)
SELECT
    panel_clean,
    designation_clean,
    is_hit,
    entry_id,
    if(is_hit, coalesce(canonical, ''), NULL) AS canonical,
    CASE WHEN is_hit THEN
        regexp_replace(coalesce(COLUMNS('^l\d$'), ''), '^[\pZ\t-\r\x1c-\x1f\x85]*$', 'Non classé')
    END,
    if(is_hit, confidence, NULL) AS confidence
FROM latest
