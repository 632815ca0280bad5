-- The records of both deliveries, cleaned, validated and judged within their own delivery.
WITH cleaned AS (
    SELECT
        line.*,
        panel_clean,
        if(units_text IN ('', '-', 'nan', 'none', 'null', 'n/a'), NULL, units_text)
            AS designation_clean,
        coalesce(len(string_split(designation_clean, ' ')), 0) AS token_count,
        regexp_full_match(coalesce(id, ''), '[\pZ\t-\r\x1c-\x1f\x85]*') AS missing_id,
        NOT missing_id AND designation_clean IS NOT NULL AS is_valid,
        if(is_valid, sha256(id || '|' || designation_clean), NULL) AS row_hash
    FROM _all_lines AS line
    LEFT JOIN _clean_panels USING (panel)
    LEFT JOIN _base_texts AS base ON base.text = designation
    LEFT JOIN _with_units AS units ON units.text = base_text
)
SELECT
    *,
    CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN row_seq > min(row_seq) OVER (PARTITION BY delivery, row_hash, raw_file, batch_no)
            THEN 'intra'
        WHEN row_number() OVER (PARTITION BY delivery, row_hash ORDER BY raw_file, row_seq) > 1
            THEN 'cross'
        ELSE 'kept'
    END AS outcome
FROM cleaned
