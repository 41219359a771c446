-- uses: stock_position
WITH gaps AS (
    SELECT
        comp_cd, branch_cd, prod_cd,
        wms_total_qty + waiting_qty - cms_total_qty AS gap_qty,
        if(comp_cd = 'HQ' AND branch_cd = 0, (
            SELECT coalesce(sum(qty), 0) FROM location_detail d
            WHERE d.prod_cd = p.prod_cd AND site_cd = 'HOME' AND loc_barcode = '999000000000'
        ), 0) AS parked_qty,
        (
            SELECT coalesce(sum(stock_qty), 0) FROM ledger_stock s JOIN branch_warehouse w USING (whouse_cd)
            WHERE s.prod_cd = p.prod_cd AND w.comp_cd = p.comp_cd AND w.branch_cd = p.branch_cd
                AND (trbl_yn = 0 AND whouse_nm NOT ILIKE 'TROUBLE%') IS NOT TRUE
        ) AS trouble_qty
    FROM stock_position p
)
SELECT * EXCLUDE (offset_qty), CASE
    WHEN offset_qty = abs(gap_qty) THEN 'explained'
    WHEN offset_qty > 0 AND offset_qty < abs(gap_qty) THEN 'partly'
    WHEN offset_qty > abs(gap_qty) THEN 'exceeded'
    ELSE 'unexplained' END AS verdict
FROM (SELECT *, if(gap_qty < 0, parked_qty, trouble_qty) AS offset_qty FROM gaps WHERE gap_qty <> 0)
