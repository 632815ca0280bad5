-- Usable results with the depth of their path, and the depth to which the taxonomy has it.
WITH results AS (
    SELECT
        *,
        [l1, l2, l3, l4, l5] AS levels,
        (list_position(levels || ['Non classé'], 'Non classé') - 1)::INTEGER AS depth
    FROM parse_classifications
    WHERE status = 'ok'
)
SELECT reply_id, panel, confidence, levels, depth, coalesce(max(len(names)), 0) AS known_depth
FROM results
LEFT JOIN (SELECT names FROM _nodes WHERE doc_name = 'active')
    ON len(names) <= depth AND names = levels[:len(names)]
GROUP BY ALL
