SELECT
    rule_priority AS winner_priority,
    priority AS loser_priority,
    panel_canonical AS winner_canonical,
    canonical AS loser_canonical,
    count(*) AS panel_count,
    sum(row_count)::BIGINT AS row_count,
    arg_min(panel_clean, rank_no) AS example_panel,
    levels[1] <> l1 AS crosses_domain
FROM _gold_panels
JOIN _active_matches USING (panel_clean)
WHERE canonical <> panel_canonical
GROUP BY ALL
