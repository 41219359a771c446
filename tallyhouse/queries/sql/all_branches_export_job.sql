-- uses: scored_position
SELECT
    '2026-01' AS snapshot_month, snapshot_ts, comp_cd, branch_cd, prod_cd, prod_nm,
    cms_qty, wms_qty, waiting_qty, accuracy
FROM scored_position
