WITH before AS (
    SELECT panel_clean, coalesce(arg_min(canonical, priority), panel_clean) AS silver_canonical
    FROM _gold_panels
    LEFT JOIN (SELECT * FROM load_rules WHERE doc_name = 'legacy')
        ON regexp_matches(panel_clean, regex)
    GROUP BY panel_clean
)
SELECT row_hash, panel_clean, token_count, silver_canonical, panel_canonical, COLUMNS('^category_l')
FROM _gold
JOIN before USING (panel_clean)
