WITH banded AS (
    SELECT *, origin AS o, category_l1 AS l, CASE
        WHEN token_count <= 10 THEN '1-10'
        WHEN token_count <= 50 THEN '11-50'
        WHEN token_count <= 150 THEN '51-150'
        ELSE '>150'
    END AS b
    FROM enrich_gold
)
SELECT
    grouping(o, l, b)::INTEGER AS subtotal_no,
    coalesce(o, '') AS origin,
    coalesce(l, '') AS category_l1,
    coalesce(b, '') AS length_band,
    count(*) AS row_count,
    count(DISTINCT panel_clean) AS panel_count,
    count(DISTINCT panel_canonical) AS canonical_count,
    avg(token_count) AS avg_tokens,
    100 * count(*) / (SELECT count(*) FROM banded) AS share_pct
FROM banded
GROUP BY CUBE (o, l, b)
HAVING count(*) > 0
