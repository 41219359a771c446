-- uses: product_grid
SELECT
    branch_cd, snapshot_ts, brand_nm, abs(gap_qty) AS swap_qty,
    min(prod_cd) FILTER (gap_qty < 0) AS short_prod_cd, min(prod_cd) FILTER (gap_qty > 0) AS over_prod_cd
FROM (FROM product_grid QUALIFY lag(gap_qty) OVER (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts) = 0)
WHERE gap_qty <> 0 AND brand_nm IS NOT NULL
GROUP BY ALL
HAVING count(*) = 2 AND sum(gap_qty) = 0
