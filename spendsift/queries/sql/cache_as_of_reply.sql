SELECT
    reply_id,
    reply.panel,
    replied_at,
    entry_id,
    cached_at,
    CASE
        WHEN entry_id IS NULL THEN 'uncached'
        WHEN entry.status <> 'ok' THEN 'retry'
        WHEN reply.status <> 'ok' THEN 'failed'
        WHEN reply.canonical = coalesce(entry.canonical, '')
            AND [reply.l1, reply.l2, reply.l3, reply.l4, reply.l5] = list_transform(
                [entry.l1, entry.l2, entry.l3, entry.l4, entry.l5],
                lambda x: if(regexp_matches(x, '[^\pZ\t-\r\x1c-\x1f\x85]'), x, 'Non classé')
            ) THEN 'same'
        ELSE 'changed'
    END AS outcome
FROM _timed_results AS reply
LEFT JOIN (
    FROM cached_results WHERE model_name = 'trieur-2' AND taxonomy_name = 'active'
) AS entry
    ON entry.panel = reply.panel
    AND coalesce(entry.designation, '') = coalesce(reply.designation, '')
    AND cached_at <= replied_at
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY cached_at DESC, entry_id DESC) = 1
