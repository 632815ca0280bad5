-- Each distinct logged response as strict JSON or null, as it is and without its fence lines.
-- DuckDB accepts trailing commas and NaN, so those are looked for outside the strings.
WITH trimmed AS (
    SELECT
        response,
        regexp_replace(response, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS text
    FROM (
        SELECT response FROM model_replies
        UNION SELECT response FROM audit_replies
        UNION SELECT response FROM induction_replies
    )
), readings AS (
    SELECT response, list_transform(
        [text, if(text ^@ '```', regexp_replace(text, '(?m)^\s*```.*$', '', 'g'), text)],
        lambda reading: if(
            json_valid(reading) AND NOT regexp_matches(
                regexp_replace(reading, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)'
            ),
            reading,
            NULL
        )
    ) AS strict
    FROM trimmed
)
SELECT response, strict[1]::JSON AS reply, strict[2]::JSON AS unfenced FROM readings
