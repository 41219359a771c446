-- The products whose outflow is forecast, with the outflow that took place.
-- uses: product_grid
SELECT
    branch_cd, prod_cd,
    max(cms_qty) FILTER (snapshot_ts < TIMESTAMP '2026-01-01') AS book_qty,
    sum(greatest(cms_qty - next_qty, 0)) AS actual_outflow
FROM (SELECT *, lead(cms_qty) OVER (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts) AS next_qty FROM product_grid)
WHERE next_ts::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'
GROUP BY branch_cd, prod_cd
HAVING book_qty IS NOT NULL
