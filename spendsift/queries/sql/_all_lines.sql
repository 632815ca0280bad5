-- The records of both deliveries with their batch.
SELECT
    *,
    (row_seq - 1) // 100000 AS batch_no,
    printf(
        'chunk_%07d_%07d.parquet',
        batch_no * 100000 + 1,
        max(row_seq) OVER (PARTITION BY delivery, raw_file, batch_no)
    ) AS chunk
FROM (SELECT 1 AS delivery, * FROM purchase_lines UNION ALL SELECT 2, * FROM later_lines)
