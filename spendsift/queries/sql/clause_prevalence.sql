SELECT
    seq_no,
    clause_name,
    count(*) FILTER (regexp_matches(designation, regex, 'i')) AS designation_rows,
    count(*) FILTER (regexp_matches(panel, regex, 'i')) AS panel_rows,
    count(*) FILTER (regexp_matches(base_text, regex, 'i')) AS cleaned_panel_rows
FROM clause_patterns
LEFT JOIN (purchase_lines LEFT JOIN _base_texts ON text = panel) ON true
GROUP BY ALL
