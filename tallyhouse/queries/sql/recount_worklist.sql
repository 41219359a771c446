-- uses: scored_position, located_lots
SELECT
    branch_cd, site_cd, loc_barcode, prod_cd,
    dense_rank() OVER (PARTITION BY branch_cd ORDER BY site_cd, loc_barcode) AS stop_no,
    sum(coalesce(qty, 0)) AS expected_qty,
    accuracy
FROM located_lots
JOIN (SELECT branch_cd, prod_cd, min(accuracy) AS accuracy FROM scored_position GROUP BY ALL) USING (branch_cd, prod_cd)
WHERE accuracy < 100
GROUP BY branch_cd, site_cd, loc_barcode, prod_cd, accuracy
