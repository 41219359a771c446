-- uses: product_grid
SELECT
    prod_cd, count(*) FILTER (gap_qty < 0) AS short_branches, count(*) FILTER (gap_qty > 0) AS over_branches,
    sum(-gap_qty) FILTER (gap_qty < 0) AS short_qty, sum(gap_qty) FILTER (gap_qty > 0) AS over_qty,
    least(short_qty, over_qty) AS offset_qty,
    first(branch_cd ORDER BY gap_qty, branch_cd) AS most_short_branch,
    first(branch_cd ORDER BY gap_qty DESC, branch_cd) AS most_over_branch
FROM product_grid
WHERE next_ts IS NULL AND is_present
GROUP BY prod_cd
HAVING min(gap_qty) < 0 AND max(gap_qty) > 0
