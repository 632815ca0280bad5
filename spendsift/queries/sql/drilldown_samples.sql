WITH banded AS (
    SELECT
        *,
        CASE
            WHEN token_count <= quantile_cont(token_count, 0.25) OVER () THEN 'short'
            WHEN token_count <= quantile_cont(token_count, 0.75) OVER () THEN 'medium'
            ELSE 'long'
        END AS length_band
    FROM panel_search
)
SELECT
    length_band,
    (row_number() OVER in_band)::INTEGER AS sample_no,
    row_hash,
    panel_clean,
    token_count,
    designation_clean[:120] || if(length(designation_clean) > 120, '…', '') AS sample_text
FROM banded
WINDOW in_band AS (PARTITION BY length_band ORDER BY panel_clean, token_count, row_hash)
QUALIFY sample_no <= 3
