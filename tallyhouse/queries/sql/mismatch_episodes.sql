-- uses: product_grid
WITH marked AS (
    SELECT *, count(*) FILTER (coalesce(gap_qty, 0) = 0) OVER in_time AS breaks, lead(is_present) OVER in_time AS stays
    FROM product_grid
    WINDOW in_time AS (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts)
)
SELECT
    branch_cd, prod_cd, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS last_ts, count(*) AS snapshot_count,
    max(abs(gap_qty)) AS peak_gap, last(next_ts ORDER BY snapshot_ts) AS closed_ts,
    CASE last(stays ORDER BY snapshot_ts) WHEN true THEN 'matched' WHEN false THEN 'removed' ELSE 'open' END AS outcome
FROM marked
WHERE gap_qty <> 0
GROUP BY branch_cd, prod_cd, breaks
