-- uses: mismatch_episodes, product_grid
SELECT e.branch_cd, e.prod_cd, g.gap_qty, e.start_ts AS since_ts, e.snapshot_count
FROM mismatch_episodes e
JOIN product_grid g ON (g.branch_cd, g.prod_cd, g.snapshot_ts) = (e.branch_cd, e.prod_cd, e.last_ts)
WHERE e.outcome = 'open'
