-- One row per canonical of gold.
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, panel_canonical))::INTEGER AS rank_no,
    panel_canonical,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    count(DISTINCT panel_clean) AS panel_count,
    count(*) FILTER (panel_clean = panel_canonical) AS identity_rows,
    avg(token_count) AS avg_tokens,
    min(levels) AS path
FROM _gold
GROUP BY panel_canonical
