SELECT
    count(*) AS row_count,
    count(DISTINCT panel_clean) AS panel_count,
    avg(token_count) AS avg_tokens,
    median(token_count) AS median_tokens,
    min(token_count) AS min_tokens,
    max(token_count) AS max_tokens,
    quantile_cont(token_count, 0.90) AS p90_tokens,
    quantile_cont(token_count, 0.95) AS p95_tokens,
    stddev_samp(token_count) AS std_tokens
FROM panel_search
