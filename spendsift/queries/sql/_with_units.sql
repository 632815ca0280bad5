-- Texts with their units joined. RE2 has no lookaround, so each pass cuts the text at word
-- boundaries and rewrites the pieces that are a whole quantity.
WITH texts AS (
    SELECT designation AS text FROM purchase_lines
    UNION SELECT base_text FROM _base_texts
    UNION SELECT rest FROM _without_trailing
), quantities AS (
    SELECT text, array_to_string(list_transform(
        regexp_extract_all(
            text, '\p{Nd}+[\pZ\t-\r\x1c-\x1f\x85]+\pL[\pL\pN_]*|[\pL\pN_]+|[^\pL\pN_]+'
        ),
        lambda piece: if(
            regexp_full_match(
                lower(piece), '\p{Nd}+[^\pL\pN_]*(gb|tb|mb|mm|cm|kg|kw|mpa|bar|m|g|l|w)'
            ),
            regexp_replace(lower(piece), '[^\pL\pN_]+', ''),
            piece
        )
    ), '') AS so_far
    FROM texts
), sizes AS (
    SELECT text, array_to_string(list_transform(
        regexp_extract_all(
            so_far, '(?i:dn|pn)[\pZ\t-\r\x1c-\x1f\x85]+\pN[\pL\pN_]*|[\pL\pN_]+|[^\pL\pN_]+'
        ),
        lambda piece: if(
            regexp_full_match(lower(piece), '(dn|pn)[^\pL\pN_]*\p{Nd}+'),
            regexp_replace(lower(piece), '[^\pL\pN_]+', ''),
            piece
        )
    ), '') AS so_far
    FROM quantities
)
SELECT text, array_to_string(list_transform(
    regexp_extract_all(
        so_far, '\p{Nd}+[\pZ\t-\r\x1c-\x1f\x85]+\pL[\pL\pN_]*|[\pL\pN_]+|[^\pL\pN_]+'
    ),
    lambda piece: regexp_replace(piece, '^(\p{Nd}+)[^\pL\pN_]*(?i:to)$', '\1tb')
), '') AS units_text
FROM sizes
