WITH elements AS (
    SELECT
        batch_no,
        unnest(reply -> '$[*]') AS element,
        generate_subscripts(reply -> '$[*]', 1)::INTEGER AS group_no
    FROM induction_replies
    JOIN _json_responses USING (response)
), objects AS (
    SELECT *, list_transform(
        ['l1', 'l2', 'l3', 'l4', 'l5'],
        lambda level: if(json_type(element, level) = 'VARCHAR', element ->> level, 'Non classé')
    ) AS levels
    FROM elements
    WHERE json_type(element) = 'OBJECT'
)
SELECT
    batch_no,
    group_no,
    if(json_type(element, 'canonical') = 'VARCHAR', element ->> 'canonical', '') AS canonical,
    levels[1] AS l1, levels[2] AS l2, levels[3] AS l3, levels[4] AS l4, levels[5] AS l5,
    [
        panel ->> '$' FOR panel IN json_extract(element, '$.panels[*]')
        IF json_type(panel) = 'VARCHAR' AND (panel ->> '$') <> ''
    ] AS panels
FROM objects
