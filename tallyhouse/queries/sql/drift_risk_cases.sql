-- The cases that the drift risk model scores, with what became of them.
-- uses: product_grid
SELECT
    branch_cd, snapshot_ts, prod_cd,
    lead((is_present AND gap_qty <> 0)::INTEGER) OVER (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts) AS drifted
FROM product_grid
QUALIFY gap_qty = 0 AND snapshot_ts >= TIMESTAMP '2026-01-01'
