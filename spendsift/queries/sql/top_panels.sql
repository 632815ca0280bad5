SELECT rank_no::INTEGER AS rank_no, (rank_no - 1) // 100 + 1 AS batch_no, panel_clean, row_count
FROM _gold_panels
WHERE rank_no <= 500
