-- uses: product_grid
WITH banded AS (
    SELECT *, CASE
        WHEN score = 100 THEN 'exact' WHEN score >= 95 THEN 'near' WHEN score > 0 THEN 'off' WHEN score = 0 THEN 'zero'
        ELSE 'absent' END AS to_band
    FROM product_grid
),
moves AS (
    SELECT branch_cd, lag(to_band) OVER (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts) AS from_band, to_band
    FROM banded
)
SELECT *, count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY branch_cd, from_band) AS move_share
FROM moves
WHERE from_band IS NOT NULL AND (from_band <> 'absent' OR to_band <> 'absent')
GROUP BY branch_cd, from_band, to_band
