-- Every distinct text of both deliveries after each stage of base cleaning.
SELECT
    text,
    lower(replace(text, 'İ', 'i' || chr(775))) AS lowered,
    strip_accents(lowered) AS folded,
    regexp_replace(
        translate(folded, '⁰¹²³⁴⁵⁶⁷⁸⁹', '0123456789'),
        '[^\pL\pN_°/.\-\pZ\t-\r\x1c-\x1f\x85]', ' ', 'g'
    ) AS stripped,
    trim(regexp_replace(stripped, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS base_text
FROM (
    SELECT unnest([id, panel, designation]) AS text FROM purchase_lines
    UNION
    SELECT unnest([panel, designation]) FROM later_lines
)
