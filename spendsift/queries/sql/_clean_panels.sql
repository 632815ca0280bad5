-- Each distinct panel after all cleaning steps.
SELECT
    panel,
    if(units_text IN ('', '-', 'nan', 'none', 'null', 'n/a'), NULL, units_text) AS panel_clean
FROM _bare_panels
JOIN _without_leading AS opening ON opening.text = bare
JOIN _without_trailing AS closing ON closing.text = opening.rest
JOIN _with_units AS units ON units.text = closing.rest
