-- Texts and what is left of them after trying each leading phrase once.
WITH phrases AS (
    SELECT [
        'achats? de?', 'acquisitions? de?', 'locations? de?', 'remplacements? de?',
        'installations? de?', 'maintenances? de?', 'entretiens? de?', 'amenagements? de?',
        'mise en (place|œuvre|oeuvre|service) de?', 'fourniture et pose de?',
        'prestations? de', 'reparations? de', 'renovations? de', '(un|une|de|des|du)'
    ] AS in_order
)
SELECT
    text,
    CASE WHEN regexp_matches(text, '(^| )(d|de|des|du|un|une) ') THEN list_reduce(
        [text] || (SELECT in_order FROM phrases),
        lambda rest, phrase: regexp_replace(rest, '^' || phrase || ' ', '')
    ) ELSE text END AS rest
FROM (SELECT DISTINCT unnest([base_text, bare]) AS text FROM _bare_panels)
