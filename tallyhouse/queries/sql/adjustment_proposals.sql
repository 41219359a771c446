-- uses: product_grid, measured_history
WITH judged AS (
    SELECT *, if(is_known AND waiting_qty = 0, nullif(gap_qty, 0), NULL) AS adjustment_qty
    FROM product_grid
    LEFT JOIN (
        SELECT branch_cd, snapshot_ts, prod_cd, bool_and(is_measured) AS is_known FROM measured_history GROUP BY ALL
    ) USING (branch_cd, snapshot_ts, prod_cd)
)
SELECT
    branch_cd, prod_cd, newest.cms_qty AS book_qty, newest.adjustment_qty,
    coalesce(
        max(earlier.next_ts) FILTER (earlier.adjustment_qty IS DISTINCT FROM newest.adjustment_qty),
        min(earlier.snapshot_ts)
    ) AS since_ts
FROM (FROM judged WHERE next_ts IS NULL AND adjustment_qty IS NOT NULL) newest
JOIN judged earlier USING (branch_cd, prod_cd)
GROUP BY branch_cd, prod_cd, newest.cms_qty, newest.adjustment_qty
HAVING since_ts <= max(newest.snapshot_ts) - INTERVAL 7 DAY
