-- Texts and what is left of them after trying each trailing phrase once.
SELECT
    text,
    text
        .regexp_replace(
            ' \p{Nd}[\p{Nd} ,]*(kg|g|l|m|cm|mm|kw|w|ml|cl|dl|€|(euro|unité|piece|pièce|lot)s?)\.?$',
            ''
        )
        .regexp_replace(' (etc|etc\.|…|\.\.\.)$', '')
        .regexp_replace(' (environ|approx|environnement)[\p{Nd} ]*$', '')
        .regexp_replace(' (y compris|y/c|compris)$', '')
        .regexp_replace(' (hors taxe|ht|ttc)$', '')
        .regexp_replace(' \(.*\)$', '')
        .regexp_replace(' \[.*\]$', '') AS rest
FROM (SELECT rest AS text FROM _without_leading UNION SELECT lowered FROM _lowered_panels)
