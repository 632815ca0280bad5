-- Each distinct panel in lower case, with its white space squeezed.
SELECT text AS panel, trim(regexp_replace(lowered, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS lowered
FROM _base_texts
WHERE text IN (SELECT panel FROM purchase_lines)
