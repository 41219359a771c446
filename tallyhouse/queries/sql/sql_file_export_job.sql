-- uses: scored_position
SELECT branch_cd, prod_cd, prod_nm, cms_qty, wms_qty, waiting_qty, accuracy
FROM scored_position
WHERE comp_cd = 'OVERSEAS'
