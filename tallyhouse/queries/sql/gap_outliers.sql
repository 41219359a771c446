-- uses: product_grid
WITH centred AS (
    SELECT branch_cd, prod_cd, snapshot_ts, gap_qty, median(gap_qty) OVER product AS median_gap
    FROM product_grid
    WHERE is_present
    WINDOW product AS (PARTITION BY branch_cd, prod_cd)
    QUALIFY count(*) OVER product >= 8
)
SELECT *, (gap_qty - median_gap) / greatest(median_deviation, 1) AS outlier_score
FROM (
    SELECT *, median(abs(gap_qty - median_gap)) OVER (PARTITION BY branch_cd, prod_cd) AS median_deviation FROM centred
)
WHERE abs(outlier_score) > 10
