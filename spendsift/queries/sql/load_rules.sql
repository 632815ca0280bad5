WITH entries AS (
    SELECT
        doc_name,
        unnest(document -> '$.patterns[*]') AS entry,
        generate_subscripts(document -> '$.patterns[*]', 1)::INTEGER AS priority
    FROM _documents
), complete AS (
    SELECT *, list_transform(
        ['l1', 'l2', 'l3', 'l4', 'l5'],
        lambda level: if(json_type(entry, level) = 'VARCHAR', entry ->> level, 'Non classé')
    ) AS levels
    FROM entries
    WHERE json_type(entry, 'regex') = 'VARCHAR' AND json_type(entry, 'canonical') = 'VARCHAR'
)
SELECT
    doc_name, priority, entry ->> 'regex' AS regex, entry ->> 'canonical' AS canonical,
    levels[1] AS l1, levels[2] AS l2, levels[3] AS l3, levels[4] AS l4, levels[5] AS l5
FROM complete
