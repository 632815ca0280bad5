-- Each distinct panel after base cleaning and clause removal. DuckDB compiles a pattern from a
-- table for every row, so one search over all panels, a line each, first finds those with a clause.
WITH panels AS (
    SELECT text AS panel, base_text FROM _base_texts WHERE text IN (SELECT panel FROM _all_lines)
), with_clause AS (
    SELECT unnest(
        regexp_extract_all(
            (SELECT string_agg(base_text, chr(10)) FROM panels),
            (SELECT '(?im)^.*((' || string_agg(regex, ')|(') || ')).*$' FROM clause_patterns)
        ).array_to_string(chr(10)).string_split(chr(10))
    )
), blanked AS (
    SELECT
        *,
        CASE WHEN base_text IN (FROM with_clause) THEN list_reduce(
            [base_text] || (SELECT list(regex ORDER BY seq_no) FROM clause_patterns),
            lambda rest, clause: regexp_replace(rest, clause, ' ', 'gi')
        ) ELSE base_text END AS rest
    FROM panels
)
SELECT
    panel,
    base_text,
    rest.regexp_replace(' +', ' ', 'g').regexp_replace(' ([.-]) ?', '\1 ', 'g').trim(' .-') AS bare
FROM blanked
