-- uses: snapshot_comparison
SELECT
    branch_cd, strftime(snapshot_ts, 'report_%Y-%m-%d_%H%M.csv') AS report_name,
    prod_cd, nullif(prod_nm, '') AS prod_nm,
    accuracy_yesterday, accuracy_today, change, cms_qty_yesterday, cms_qty_today,
    wms_qty_yesterday, wms_qty_today, waiting_qty_yesterday, waiting_qty_today
FROM snapshot_comparison
WHERE is_changed
