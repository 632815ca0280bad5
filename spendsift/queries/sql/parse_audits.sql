WITH usable AS (
    SELECT response, unfenced AS audit, unfenced -> 'corrected' AS correction
    FROM _json_responses
    WHERE json_type(unfenced, 'valid') = 'BOOLEAN' AND json_type(unfenced, 'verdict') = 'VARCHAR'
)
SELECT DISTINCT
    audit_id,
    audit IS NOT NULL AS parsed,
    coalesce((audit ->> 'valid') = 'true', false) AS is_valid,
    coalesce(audit ->> 'verdict', 'HARD_FAIL') AS verdict,
    coalesce([
        item ->> '$' FOR item IN json_extract(audit, '$.failed_checks[*]')
        IF json_type(item) = 'VARCHAR'
    ], []) AS failed_checks,
    if(json_type(audit, 'confidence_flag') = 'VARCHAR', audit ->> 'confidence_flag', NULL)
        AS confidence_flag,
    if(json_type(audit, 'audit_note') = 'VARCHAR', audit ->> 'audit_note', '') AS audit_note,
    coalesce(len(json_keys(correction)) > 0, false) AS has_correction,
    CASE WHEN has_correction
        THEN if(json_type(correction, 'canonical') = 'VARCHAR', correction ->> 'canonical', '')
    END AS corrected_canonical,
    CASE WHEN has_correction THEN list_transform(
        ['l1', 'l2', 'l3', 'l4', 'l5'],
        lambda level: if(
            json_type(correction, level) = 'VARCHAR'
                AND regexp_matches(correction ->> level, '[^\pZ\t-\r\x1c-\x1f\x85]'),
            correction ->> level,
            'Non classé'
        )
    ) END AS corrected_levels,
    CASE WHEN json_type(correction, 'corrected_confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(correction ->> 'corrected_confidence' AS DOUBLE)
    END AS corrected_confidence
FROM audit_replies
LEFT JOIN usable USING (response)
