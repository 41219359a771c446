-- uses: scored_position
SELECT
    '2026-01/Stock_2026-01-10_0800.csv' AS snapshot_name, prod_cd, nullif(prod_nm, '') AS prod_nm,
    cms_qty, wms_qty, waiting_qty, accuracy
FROM scored_position
WHERE comp_cd = 'HQ' AND branch_cd = 0
