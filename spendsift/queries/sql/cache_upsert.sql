WITH entries AS (
    SELECT *, 'stored' AS origin FROM cached_results
    UNION ALL BY NAME
    SELECT
        result.*, designation, reply_id AS entry_id, replied_at AS cached_at,
        'trieur-2' AS model_name, 'active' AS taxonomy_name, 'reply' AS origin
    FROM model_replies
    JOIN parse_classifications AS result USING (reply_id)
)
SELECT
    panel, coalesce(designation, '') AS designation, model_name, taxonomy_name,
    status, canonical, l1, l2, l3, l4, l5, confidence, cached_at, origin
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY panel, coalesce(entries.designation, ''), model_name, taxonomy_name
    ORDER BY cached_at DESC, origin = 'reply' DESC, entry_id DESC
) = 1
