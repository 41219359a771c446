-- uses: stock_position
SELECT
    comp_cd, branch_cd, TIMESTAMP '2026-01-10 08:00:00' AS snapshot_ts, prod_cd, prod_nm,
    cms_total_qty AS cms_qty, wms_total_qty AS wms_qty, waiting_qty,
    coalesce(wms_qty + waiting_qty, 0) AS physical_qty,
    CASE
        WHEN cms_qty = physical_qty AND cms_qty >= 0 THEN 100
        WHEN least(cms_qty, physical_qty) <= 0 THEN 0
        ELSE least(printf('%.1f', least(cms_qty, physical_qty) / greatest(cms_qty, physical_qty) * 100)::DOUBLE, 99.9)
    END AS accuracy
FROM stock_position
