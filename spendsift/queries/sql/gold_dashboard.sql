SELECT 'panels_ranked' AS report, rank_no, panel_clean AS label, row_count, cumulative_pct AS metric
FROM panels_ranked
UNION ALL
SELECT 'panel_token_buckets', rank_no, panel_clean, row_count, pct_over_150 FROM panel_token_buckets
UNION ALL
SELECT side, rank_no, panel_clean, row_count, avg_tokens FROM verbosity_extremes
UNION ALL
SELECT 'panel_diversity', rank_no, panel_clean, row_count, diversity_pct FROM panel_diversity
UNION ALL
SELECT 'canonicals_ranked', rank_no, panel_canonical, row_count, cumulative_pct
FROM canonicals_ranked
