WITH usable AS (
    SELECT response, reply, list_transform(
        reply ->> ['l1', 'l2', 'l3', 'l4', 'l5'],
        lambda name: if(regexp_matches(name, '[^\pZ\t-\r\x1c-\x1f\x85]'), name, NULL)
    ) AS levels
    FROM _json_responses
    WHERE coalesce(json_type(reply, 'confidence'), 'DOUBLE') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND len(list_filter(
            ['canonical', 'l1', 'l2', 'l3', 'l4', 'l5'],
            lambda name: json_type(reply, name) IN ('VARCHAR', 'NULL')
        )) = 6
)
SELECT DISTINCT
    reply_id,
    panel,
    if(reply IS NULL, 'failed', 'ok') AS status,
    coalesce(reply ->> 'canonical', '') AS canonical,
    coalesce(levels[1], 'Non classé') AS l1,
    coalesce(levels[2], 'Non classé') AS l2,
    coalesce(levels[3], 'Non classé') AS l3,
    coalesce(levels[4], 'Non classé') AS l4,
    coalesce(levels[5], 'Non classé') AS l5,
    if(reply IS NULL, 0, coalesce((reply ->> 'confidence')::DOUBLE, 1)) AS confidence,
    if(json_type(reply, 'match_rationale') = 'VARCHAR', reply ->> 'match_rationale', NULL)
        AS match_rationale
FROM model_replies
LEFT JOIN usable USING (response)
