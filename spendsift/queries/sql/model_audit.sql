SELECT
    panel_clean,
    status,
    status = 'ok' AND result.confidence >= 0.85 AS audited,
    if(audited, coalesce(audit.verdict, 'HARD_FAIL'), NULL) AS verdict,
    coalesce(audited AND has_correction AND NOT is_valid, false) AS corrected,
    if(corrected, corrected_canonical, result.canonical) AS canonical,
    if(corrected, corrected_levels[1], result.l1) AS l1,
    if(corrected, corrected_levels[2], result.l2) AS l2,
    if(corrected, corrected_levels[3], result.l3) AS l3,
    if(corrected, corrected_levels[4], result.l4) AS l4,
    if(corrected, corrected_levels[5], result.l5) AS l5,
    if(corrected, corrected_confidence, result.confidence) AS confidence
FROM model_classify AS result
LEFT JOIN _latest_audits AS audit USING (reply_id)
