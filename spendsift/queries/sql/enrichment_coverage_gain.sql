WITH levels AS (
    SELECT
        origin,
        unnest([1, 2, 3, 4, 5]) AS level_no,
        unnest(levels) AS before,
        unnest([
            new.category_l1, new.category_l2, new.category_l3, new.category_l4, new.category_l5
        ]) AS after
    FROM _gold
    JOIN enrich_gold AS new USING (row_hash)
)
SELECT
    origin,
    level_no,
    count(*) AS row_count,
    count(*) FILTER (before <> 'Non classé') AS before_rows,
    count(*) FILTER (after <> 'Non classé') AS after_rows,
    100 * (after_rows - before_rows) / (SELECT count(*) FROM _gold) AS gain_pct
FROM levels
GROUP BY origin, level_no
