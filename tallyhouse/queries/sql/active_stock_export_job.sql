-- uses: scored_history
SELECT branch_cd, prod_cd, prod_nm, brand_nm AS brand, cms_qty, wms_qty, waiting_qty, accuracy
FROM scored_history
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY branch_cd) AND is_active = 1
