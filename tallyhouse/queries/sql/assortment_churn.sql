-- uses: product_grid
SELECT
    branch_cd, snapshot_ts,
    count(*) FILTER (is_present AND was_present) AS kept_count,
    count(*) FILTER (is_present AND times_present = 1) AS new_count,
    count(*) FILTER (is_present AND NOT was_present AND times_present > 1) AS returned_count,
    count(*) FILTER (was_present AND NOT is_present) AS removed_count,
    count(*) FILTER (score_before < 100 AND NOT is_present) AS removed_mismatched
FROM (
    SELECT
        *, lag(is_present) OVER in_time AS was_present, lag(score) OVER in_time AS score_before,
        count(score) OVER in_time AS times_present
    FROM product_grid
    WINDOW in_time AS (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts)
)
WHERE snapshot_no > 1
GROUP BY ALL
