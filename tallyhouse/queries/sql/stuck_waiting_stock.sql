-- uses: product_grid
WITH since_last_change AS (
    SELECT branch_cd, prod_cd, newest.waiting_qty, g.snapshot_ts
    FROM product_grid g
    JOIN (FROM product_grid WHERE next_ts IS NULL AND waiting_qty <> 0) newest USING (branch_cd, prod_cd)
    QUALIFY bool_and(g.waiting_qty IS NOT DISTINCT FROM newest.waiting_qty)
        OVER (PARTITION BY branch_cd, prod_cd ORDER BY g.snapshot_ts DESC)
)
SELECT
    branch_cd, prod_cd, waiting_qty, min(snapshot_ts) AS since_ts, count(*) AS snapshot_count,
    date_sub('day', min(snapshot_ts), max(snapshot_ts))::INTEGER AS stuck_days
FROM since_last_change
GROUP BY branch_cd, prod_cd, waiting_qty
HAVING stuck_days >= 7
