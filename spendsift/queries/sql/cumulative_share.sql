SELECT
    rank_no,
    panel_clean,
    row_count,
    (sum(row_count) OVER (ORDER BY rank_no))::BIGINT AS cumulative_rows,
    100 * row_count / sum(row_count) OVER () AS share_pct,
    100 * cumulative_rows / sum(row_count) OVER () AS cumulative_pct
FROM _gold_panels
