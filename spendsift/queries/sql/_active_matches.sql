-- Every cleaned panel with every rule in use that matches it.
SELECT panel_clean, rule.*, min(priority) OVER (PARTITION BY panel_clean) AS winner
FROM (SELECT DISTINCT panel_clean FROM _clean_panels)
JOIN (SELECT * FROM load_rules WHERE doc_name = 'active') AS rule
    ON regexp_matches(panel_clean, regex)
