SELECT
    reply_id,
    replied_at,
    count(*) OVER day_before AS reply_count,
    count(*) FILTER (status = 'failed') OVER day_before AS failed_count,
    100 * failed_count / reply_count AS failure_pct
FROM _timed_results
WINDOW day_before AS (
    ORDER BY epoch_us(replied_at) RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW
)
