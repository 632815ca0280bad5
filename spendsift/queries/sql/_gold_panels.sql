-- One row per panel of gold.
SELECT
    panel_clean, rule_priority, panel_canonical, levels,
    count(*) AS row_count,
    count(DISTINCT designation_clean) AS designation_count,
    sum(token_count) / count(*) AS avg_tokens,
    row_number() OVER (ORDER BY count(*) DESC, panel_clean) AS rank_no
FROM _gold
GROUP BY panel_clean, rule_priority, panel_canonical, levels
