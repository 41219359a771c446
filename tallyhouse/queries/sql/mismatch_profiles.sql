-- The four shares by which products are clustered.
-- uses: product_grid, scored_history
SELECT
    branch_cd, prod_cd,
    avg((gap_qty < 0)::INTEGER) AS short_share,
    avg((gap_qty > 0)::INTEGER) AS over_share,
    avg((waiting_qty <> 0)::INTEGER) AS waiting_share,
    accuracy_share
FROM product_grid
JOIN (
    SELECT branch_cd, prod_cd, avg(accuracy) / 100 AS accuracy_share FROM scored_history GROUP BY ALL
) USING (branch_cd, prod_cd)
GROUP BY ALL
